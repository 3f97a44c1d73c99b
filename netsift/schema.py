"""Column layout of connection records.

Each record carries 41 features followed by an analyst label.  Three features
are categorical text; the other 38 are numbers (the four 0/1 flags included).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 connection features, in record order (the positional layout of capture files).
FEATURES = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land",
    "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised",
    "root_shell", "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login", "count",
    "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
    "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]

# Categorical features, in record order.
CATEGORICAL = ["protocol_type", "service", "flag"]

# 0/1 flags stored as int.
INT_FLAGS = ["land", "logged_in", "is_host_login", "is_guest_login"]

# Fractions stored as double.
RATES = [
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]

NUMERIC = [c for c in FEATURES if c not in CATEGORICAL]

LABEL = "label"

# Connection-log columns that precede the features.
CONN_KEYS = ["conn_id", "ts", "sensor", "src_ip", "dst_ip", "dst_port"]
CONN_COLUMNS = CONN_KEYS + FEATURES + [LABEL]


def feature_type(name: str) -> T.DataType:
    """Spark type of a feature in the typed connection layout."""
    if name in CATEGORICAL:
        return T.StringType()
    if name in INT_FLAGS:
        return T.IntegerType()
    if name in RATES:
        return T.DoubleType()
    return T.LongType()
