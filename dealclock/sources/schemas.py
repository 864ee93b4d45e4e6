"""Explicit schemas of the operational source tables.

Every source is read with one of these StructTypes, never with inference, so a
re-delivered file whose types drift fails loudly at the schema check instead of
silently turning ids into doubles or labels into numbers.  Times carry no zone
in the sources, so they are read as TIMESTAMP_NTZ and calendar dates derived
from them do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "crm_deals": _schema(
        ("deal_id", LONG), ("category_id", LONG), ("stage_id", STR), ("company_id", LONG),
        ("assigned_by_id", LONG), ("closed", STR), ("date_create", TS), ("closedate", TS),
        ("date_modify", TS),
    ),
    "deal_categories": _schema(("category_id", LONG), ("name", STR), ("sort", INT)),
    "deal_stages": _schema(
        ("entity_id", STR), ("status_id", STR), ("name", STR), ("sort", INT), ("semantics", STR),
    ),
    "deal_fields": _schema(
        ("deal_id", LONG), ("uf_process", LONG), ("uf_fiscal_year", LONG), ("uf_period", LONG),
        ("uf_filing", LONG),
    ),
    "field_enums": _schema(("enum_id", LONG), ("user_field_id", LONG), ("value", STR), ("sort", INT)),
    "companies": _schema(
        ("company_id", LONG), ("date_create", TS), ("tax_id", STR), ("company_type", STR),
        ("office", STR), ("group_id", LONG),
    ),
    "task_links": _schema(("link_id", LONG), ("task_id", LONG), ("field_id", INT), ("value", STR)),
    "time_entries": _schema(
        ("entry_id", LONG), ("task_id", LONG), ("user_id", LONG), ("seconds", LONG),
        ("created_date", TS), ("logged_at", TS), ("comment_text", STR),
    ),
    "employee_rates": _schema(("user_id", LONG), ("hourly_cost", DBL), ("office", STR)),
    "invoices": _schema(
        ("invoice_id", LONG), ("tax_id", STR), ("issue_date", DATE), ("base_amount", DBL),
        ("kind", STR), ("series", STR),
    ),
    "expert_verdicts": _schema(
        ("verdict_id", LONG), ("deal_id", LONG), ("verdict", STR), ("reviewer_id", LONG),
        ("recorded_at", TS),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
