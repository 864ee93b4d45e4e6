"""Column expressions for the polymorphic task-link values.

A task link stores the linked CRM entity as text: ``D_<deal>``, ``CO_<company>``,
``C_<contact>``, ``L_<lead>``.  Field 6 is the CRM link field.  Values are
compared exactly as stored (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRM_LINK_FIELD = 6
DEAL_PREFIX = "D_"
COMPANY_PREFIX = "CO_"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_deal_value(value: str | Column = "value") -> Column:
    """Value starts with the case-sensitive deal prefix ``D_``."""
    return _c(value).startswith(DEAL_PREFIX)


def is_crm_deal_link(value: str | Column = "value", field: str | Column = "field_id") -> Column:
    """A deal link on the CRM link field."""
    return (_c(field) == CRM_LINK_FIELD) & is_deal_value(value)


def parse_prefixed_id(value: str | Column, prefix: str) -> Column:
    """Id after ``prefix`` when the rest is all digits, else NULL."""
    v = _c(value)
    digits = F.substring(v, len(prefix) + 1, 1 << 20)
    return F.when(v.startswith(prefix) & digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


def parse_deal_id(value: str | Column = "value") -> Column:
    return parse_prefixed_id(value, DEAL_PREFIX)


def parse_company_id(value: str | Column = "value") -> Column:
    return parse_prefixed_id(value, COMPANY_PREFIX)


def link_prefix(value: str | Column = "value") -> Column:
    """Text before the first underscore; the whole value when it has none."""
    return F.substring_index(_c(value), "_", 1)
