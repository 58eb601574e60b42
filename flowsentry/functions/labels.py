"""Attack-family label cleaning and class naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsentry.schema import BENIGN

# Whole-value spelling fixes applied after trimming spaces: exported alias -> family.
LABEL_ALIASES: dict[str, str] = {"Backdoor": "Backdoors"}


def clean_attack_cat(col: Column | str) -> Column:
    """Trim spaces and map known aliases; NULL or blank stays NULL.

    Matching is exact after trimming, so unknown spellings keep their text
    (an unknown family stays its own class). Cleaning is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    out = F.when(t == "", F.lit(None).cast("string"))
    for raw, fixed in LABEL_ALIASES.items():
        out = out.when(t == raw, F.lit(fixed))
    return out.otherwise(t)


def class_name(cleaned: Column | str) -> Column:
    """Class name of a cleaned family: the family itself, or Normal for benign (NULL)."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.coalesce(c, F.lit(BENIGN))


def flow_class(col: Column | str) -> Column:
    """Class name straight from a raw attack_cat value."""
    return class_name(clean_attack_cat(col))


def binary_truth(label: Column | str) -> Column:
    """'attack' / 'benign' from the trimmed label flag; NULL for any other value."""
    c = F.trim(F.col(label) if isinstance(label, str) else label)
    return F.when(c == "1", F.lit("attack")).when(c == "0", F.lit("benign"))
