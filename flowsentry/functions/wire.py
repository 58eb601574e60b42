"""Wire format of the live flow topic: one compact JSON object per flow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.schema import FLOW_FIELDS

MESSAGE_ID_FIELD = "UUID"


def message_schema() -> T.StructType:
    """The 49 text fields plus the optional message UUID."""
    return T.StructType(
        [T.StructField(c, T.StringType(), True) for c in FLOW_FIELDS]
        + [T.StructField(MESSAGE_ID_FIELD, T.StringType(), True)]
    )


def flow_json(fields: list[str] | None = None) -> Column:
    """Compact JSON object of the text fields in order; NULL fields are left out."""
    fields = fields or FLOW_FIELDS
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in fields]), {"ignoreNullFields": "true"})


def message_text(value: Column | str = "value") -> Column:
    """Message payload bytes as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def decode_flow(text: Column) -> Column:
    """Parse message text into the fixed message struct (case-sensitive keys)."""
    return F.from_json(text, message_schema(), {"mode": "PERMISSIVE"})
