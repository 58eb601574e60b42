"""Flow record layout: the 49 exported fields and their typed profiles."""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 flow fields in export order (UNSW-NB15 column layout, lower case).
FLOW_FIELDS: list[str] = [
    "srcip", "sport", "dstip", "dsport", "proto", "state", "dur", "sbytes",
    "dbytes", "sttl", "dttl", "sloss", "dloss", "service", "sload", "dload",
    "spkts", "dpkts", "swin", "dwin", "stcpb", "dtcpb", "smeansz", "dmeansz",
    "trans_depth", "res_bdy_len", "sjit", "djit", "stime", "ltime", "sintpkt",
    "dintpkt", "tcprtt", "synack", "ackdat", "is_sm_ips_ports", "ct_state_ttl",
    "ct_flw_http_mthd", "is_ftp_login", "ct_ftp_cm", "ct_srv_src", "ct_srv_dst",
    "ct_dst_ltm", "ct_src_ltm", "ct_src_dport_ltm", "ct_dst_sport_ltm",
    "ct_dst_src_ltm", "attack_cat", "label",
]

TARGET = "attack_cat"
BINARY_TARGET = "label"
TARGETS = [TARGET, BINARY_TARGET]

# The 47 model features: every field except the two targets, in export order.
FEATURE_FIELDS: list[str] = [c for c in FLOW_FIELDS if c not in TARGETS]

# Text fields under the int and wide profiles.
TEXT_FIELDS: list[str] = ["srcip", "dstip", "proto", "state", "service", "attack_cat", "label"]
# Text features indexed by the mixed encoding (targets excluded).
TEXT_FEATURES: list[str] = ["srcip", "dstip", "proto", "state", "service"]
# Columns a mixed-encoding dictionary is fitted for: text features, then targets.
DICTIONARY_COLUMNS: list[str] = TEXT_FEATURES + [BINARY_TARGET, TARGET]

# Decimal fields under the wide profile (seconds, bits/s, milliseconds).
WIDE_DOUBLE_FIELDS: list[str] = [
    "dur", "sload", "dload", "sjit", "djit", "sintpkt", "dintpkt", "tcprtt", "synack", "ackdat",
]
# Single-precision fields under the mixed profile.
MIXED_FLOAT_FIELDS: list[str] = [
    "dur", "sload", "dload", "stcpb", "dtcpb", "sjit", "djit", "sintpkt", "dintpkt",
    "tcprtt", "synack", "ackdat",
]
MIXED_TEXT_FIELDS: list[str] = TEXT_FIELDS[:5] + ["ct_ftp_cm"] + TARGETS

# The 42 numeric fields of the wide and int profiles, in export order.
NUMERIC_FIELDS: list[str] = [c for c in FLOW_FIELDS if c not in TEXT_FIELDS]

# The nine attack families of the training data, in the usual frequency order.
KNOWN_FAMILIES: list[str] = [
    "Generic", "Exploits", "Fuzzers", "DoS", "Reconnaissance", "Analysis",
    "Backdoors", "Shellcode", "Worms",
]
# Class name given to benign traffic (NULL attack family).
BENIGN = "Normal"
# Class name for a stored prediction index missing from the model's dictionary.
UNMAPPED = "__unmapped"

# Message-log topics.
LIVE_TOPIC = "flows-live"

PROFILES = ("raw", "int", "mixed", "wide")


def field_type(profile: str, name: str) -> T.DataType:
    """Spark type of one flow field under a schema profile."""
    if profile == "raw":
        return T.StringType()
    if profile == "int":
        return T.StringType() if name in TEXT_FIELDS else T.IntegerType()
    if profile == "mixed":
        if name in MIXED_TEXT_FIELDS:
            return T.StringType()
        return T.FloatType() if name in MIXED_FLOAT_FIELDS else T.IntegerType()
    if profile == "wide":
        if name in TEXT_FIELDS:
            return T.StringType()
        return T.DoubleType() if name in WIDE_DOUBLE_FIELDS else T.LongType()
    raise ValueError(f"unknown schema profile {profile!r}; expected one of {PROFILES}")


def flow_schema(profile: str = "wide") -> T.StructType:
    """Declared 49-field schema of a profile; every field is nullable."""
    return T.StructType([T.StructField(c, field_type(profile, c), True) for c in FLOW_FIELDS])


def csv_header() -> str:
    """The header line a flow CSV file starts with."""
    return ",".join(FLOW_FIELDS)
