"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips inference, keeps types stable from file to file, and lets
streaming sources start without sampling their input.
"""

from __future__ import annotations

# The sixteen feature columns of the prepared file, in file order; the label ``y`` follows.
FEATURE_COLUMNS = (
    "age", "job", "marital", "education", "default", "balance", "housing", "loan",
    "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome",
)

# Raw call records: the ten text columns coded by the ordinal recipe (``day`` is a number).
TEXT_COLUMNS = (
    "job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome", "y",
)
# The seven numeric columns of the raw records.
NUMERIC_COLUMNS = ("age", "balance", "day", "duration", "campaign", "pdays", "previous")
# The six measures the one-hot recipe scales.
MEASURE_COLUMNS = ("age", "balance", "duration", "campaign", "pdays", "previous")
# The yes/no flags of the raw records.
FLAG_COLUMNS = ("default", "housing", "loan", "y")
# Columns the one-hot recipe expands into one indicator per level, in output order.
ONE_HOT_COLUMNS = ("job", "marital", "education", "contact", "day", "month", "poutcome")
# The seventeen raw data columns, in export order.
RAW_COLUMNS = (
    "age", "job", "marital", "education", "default", "balance", "housing", "loan", "contact",
    "day", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y",
)

CALLS_SCHEMA = (
    "call_id bigint, client_id bigint, source_file string, line_no bigint, logged_at timestamp, "
    "age int, job string, marital string, education string, `default` string, balance int, "
    "housing string, loan string, contact string, day int, month string, duration int, "
    "campaign int, pdays int, previous int, poutcome string, y string"
)

# The raw export file as branches write it: the seventeen data columns only.
EXPORT_SCHEMA = (
    "age int, job string, marital string, education string, `default` string, balance int, "
    "housing string, loan string, contact string, day int, month string, duration int, "
    "campaign int, pdays int, previous int, poutcome string, y string"
)

FEATURES_SCHEMA = "row_key bigint, " + ", ".join(f"`{c}` double" for c in FEATURE_COLUMNS) + ", y double"

SCORES_SCHEMA = (
    "run_id bigint, row_key bigint, probability array<double>, prediction double, "
    "true_label int, scored_at timestamp"
)
