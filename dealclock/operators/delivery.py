"""Which columns a table may be delivered with.

Names that point at personal or contact data are forbidden in every delivered
table.  Feature and prediction tables may hold nothing that is known only after
a deal is done, and the blind sample nothing that gives the model's answer away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dealclock.operators.features import FORBIDDEN_FEATURES

#: Name patterns of columns that must never leave a job.
FORBIDDEN_COLUMN_PATTERNS = ["name", "email", "phone", "tax", "nif", "address", "comment"]

#: Delivered tables and the further column names that each may not have.
DELIVERED: dict[str, list[str]] = {
    "deal_facts": [],
    "linked_time_entries": [],
    "unlinked_hours_monthly": [],
    "clean_time_entries": [],
    "feature_table": FORBIDDEN_FEATURES,
    "predictions_table": FORBIDDEN_FEATURES,
    "blind_review_sample": ["prediction_min", "z", "flagged", "kind"],
    "case_mart": [],
    "group_comparison": [],
    "owner_summary": [],
    "case_list_groups": [],
    "kpi_strip": [],
    "case_explanations": [],
    "company_month_profitability": [],
}


def column_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dot-joined paths of all columns, nested struct fields included."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        out.append(path)
        dt = f.dataType
        while isinstance(dt, T.ArrayType):
            dt = dt.elementType
        if isinstance(dt, T.StructType):
            out += column_paths(dt, path + ".")
    return out


def undeliverable_columns(table: str, schema: T.StructType) -> list[str]:
    """Columns that `table` may not be delivered with, each once, in ascending order."""
    names = {n.lower() for n in DELIVERED.get(table, [])}
    return sorted({path for path in column_paths(schema)
                   if path.split(".")[-1].lower() in names
                   or any(p in path.lower() for p in FORBIDDEN_COLUMN_PATTERNS)})


def require_deliverable(table: str, df: DataFrame) -> DataFrame:
    """Return `df` unchanged, or stop the run when it carries a forbidden column."""
    if bad := undeliverable_columns(table, df.schema):
        raise ValueError(f"{table}: forbidden columns {bad}")
    return df
