"""Strict typed parsing of text flow fields.

Three numeric readings are supported:

* ``wide`` (the default, lossless): 64-bit integers and doubles. A field that
  is blank after trimming spaces is NULL; any other text that is not a number
  of the field's kind rejects the whole record.
* ``int``: 32-bit integers, no padding allowed.
* ``mixed``: 32-bit integers and single-precision floats (NaN accepted).

Every check is a JVM-side expression, so parsing stays inside whole-stage
codegen; each field yields a value column and a validity column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from flowsentry.schema import FLOW_FIELDS, field_type

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wide_parse(col: Column | str, kind: T.DataType) -> tuple[Column, Column]:
    """(value, ok) of one field under the wide profile."""
    raw = _c(col)
    if isinstance(kind, T.StringType):
        return raw, F.lit(True)
    t = F.trim(raw)
    blank = raw.isNull() | (t == "")
    # A blank field matches neither pattern, so its value is NULL as well.
    pattern = INTEGER_PATTERN if isinstance(kind, T.LongType) else DECIMAL_PATTERN
    target = "bigint" if isinstance(kind, T.LongType) else "double"
    value = F.when(t.rlike(pattern), t.try_cast(target))
    return value, blank | value.isNotNull()


def strict_parse(col: Column | str, kind: T.DataType) -> tuple[Column, Column]:
    """(value, ok) of one field under the int or mixed profile.

    NULL stays NULL; any other text must be an unpadded number of the field's
    kind (32-bit integer, or a decimal/NaN for single-precision fields).
    """
    raw = _c(col)
    if isinstance(kind, T.StringType):
        return raw, F.lit(True)
    if isinstance(kind, T.IntegerType):
        cast = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))
    else:
        cast = F.when(raw.rlike(DECIMAL_PATTERN) | (raw == "NaN"), raw.try_cast("float"))
    return cast, raw.isNull() | cast.isNotNull()


def parse_fields(profile: str, fields: list[str] | None = None) -> tuple[list[Column], list[tuple[str, Column]]]:
    """Typed value columns (aliased to the field names) and per-field validity.

    Returns ``(values, checks)`` where ``checks`` lists ``(field, ok)`` in
    schema order, so the first failing field can be named.
    """
    fields = fields or FLOW_FIELDS
    values, checks = [], []
    for name in fields:
        kind = field_type(profile, name)
        if profile == "wide":
            v, ok = wide_parse(name, kind)
        elif profile == "raw":
            v, ok = F.col(name), F.lit(True)
        else:
            v, ok = strict_parse(name, kind)
        values.append(v.cast(kind).alias(name))
        if not isinstance(kind, T.StringType):
            checks.append((name, ok))
    return values, checks


def _blank(raw: Column, profile: str) -> Column:
    """A missing field: NULL, or (wide) blank after trimming spaces."""
    if profile == "wide":
        return raw.isNull() | (F.trim(raw) == "")
    return raw.isNull()


def judge_fields(df: DataFrame, keys: list[str], profile: str = "wide") -> DataFrame:
    """Typed fields plus ``_bad``: the first field (schema order) that fails to parse.

    Each field is parsed once: the typed values and the raw text of the
    numeric fields are produced together by ``inline`` (so later filters
    cannot re-run the parsers), and a field fails exactly when its typed
    value is NULL although its text is not missing. Raw texts stay
    available as ``raw__<field>``.
    """
    values, checks = parse_fields(profile)
    numeric = [name for name, _ in checks]
    packed = F.struct(*values, *[F.col(c).alias(f"raw__{c}") for c in numeric])
    typed = df.select(*keys, F.inline(F.array(packed)))
    bad = None
    for c in numeric:
        fails = F.col(c).isNull() & ~_blank(F.col(f"raw__{c}"), profile)
        bad = F.when(fails, F.lit(c)) if bad is None else bad.when(fails, F.lit(c))
    return typed.withColumn("_bad", bad if bad is not None else F.lit(None).cast("string"))


def parsed_rows(df: DataFrame, keys: list[str], profile: str = "wide") -> DataFrame:
    """Rows whose every field parses: the keys and the 49 typed fields."""
    judged = judge_fields(df, keys, profile)
    return judged.filter(F.col("_bad").isNull()).select(*keys, *FLOW_FIELDS)


def judged_rows(df: DataFrame, keys: list[str], profile: str = "wide") -> DataFrame:
    """Every row's keys and 49 typed fields, with ``bad_column`` and its raw ``bad_text`` if a field does not parse."""
    _, checks = parse_fields(profile)
    text = F.lit(None).cast("string")
    for name, _ in checks:
        text = F.when(F.col("_bad") == name, F.col(f"raw__{name}")).otherwise(text)
    return judge_fields(df, keys, profile).select(*keys, *FLOW_FIELDS, F.col("_bad").alias("bad_column"), text.alias("bad_text"))


def failed_rows(df: DataFrame, keys: list[str], profile: str = "wide") -> DataFrame:
    """Rows with a field that does not parse: keys, ``bad_column`` and its raw ``bad_text``."""
    return judged_rows(df, keys, profile).filter(F.col("bad_column").isNotNull()).select(*keys, "bad_column", "bad_text")


def profile_ok_flags(df: DataFrame, keys: list[str], profiles: tuple[str, ...]) -> DataFrame:
    """Keys plus ``ok_<profile>``: whether every field parses, for several profiles in one pass."""
    packed, flags = [], {}
    raw_needed = set()
    for profile in profiles:
        values, checks = parse_fields(profile)
        by_name = dict(zip(FLOW_FIELDS, values))
        for name, _ in checks:
            packed.append(by_name[name].alias(f"{profile}__{name}"))
            raw_needed.add(name)
        flags[profile] = [name for name, _ in checks]
    packed += [F.col(c).alias(f"raw__{c}") for c in FLOW_FIELDS if c in raw_needed]
    typed = df.select(*keys, F.inline(F.array(F.struct(*packed))))
    outs = []
    for profile, names in flags.items():
        ok = F.lit(True)
        for c in names:
            ok = ok & (F.col(f"{profile}__{c}").isNotNull() | _blank(F.col(f"raw__{c}"), profile))
        outs.append(ok.alias(f"ok_{profile}"))
    return typed.select(*keys, *outs)
