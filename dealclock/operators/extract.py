"""Extraction operators: links, time roll-ups and the deal fact table.

All operators take and return DataFrames and run no action, except the
dimension-key assertions that guard the deal fact joins against fan-out.

Scale notes.  `time_entries` is the largest table.  Its work is pre-aggregated
before it meets the deals: entries are joined to the (much smaller) set of
single-linked tasks on task_id, repeated entry rows are collapsed on
(task_id, entry_id) -- which reuses the task_id partitioning of that join, so no
extra shuffle -- and the roll-up groups by deal with map-side partial
aggregation.  Distinct task and employee counts are computed by a two-level
aggregation instead of DISTINCT aggregates, which would expand every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealclock.functions.links import (
    is_crm_deal_link,
    is_deal_value,
    parse_deal_id,
)
from dealclock.session import audit_dimensions, bounded_broadcast, broadcast_within

DEFAULT_START = "2025-01-01"
TARGET_PIPELINE = "Tax filings"

# Custom-field ids of the enumerated deal fields and the deal_fields column of each.
ENUM_FIELDS = {
    411: ("uf_process", "process"),
    412: ("uf_fiscal_year", "fiscal_year"),
    413: ("uf_period", "period"),
    414: ("uf_filing", "filing_type"),
}


def start_date(start: str | None) -> Column:
    return F.lit(start or DEFAULT_START).cast("date")


# --------------------------------------------------------------------------- deals


def current_deals(crm_deals: DataFrame) -> DataFrame:
    """Latest snapshot per deal_id (rows equal in deal_id and date_modify are copies).

    One aggregation keyed by deal_id: the newest snapshot wins, partial
    aggregation keeps only one row per deal per map task before the shuffle.
    """
    cols = [c for c in crm_deals.columns if c != "deal_id"]
    latest = F.max_by(F.struct(*cols), F.col("date_modify")).alias("s")
    return crm_deals.groupBy("deal_id").agg(latest).select("deal_id", "s.*")


def pipeline_label(category_name: Column, category_id: Column) -> Column:
    """Pipeline name, or '(cat <id>)' when the category has no catalogue row."""
    return F.coalesce(category_name, F.concat(F.lit("(cat "), category_id.cast("string"), F.lit(")")))


def stage_entity(category_id: Column) -> Column:
    """Stage catalogue entity of a pipeline: DEAL_STAGE for 0, DEAL_STAGE_<cat> otherwise."""
    return F.when(category_id == 0, F.lit("DEAL_STAGE")).otherwise(
        F.concat(F.lit("DEAL_STAGE_"), category_id.cast("string"))
    )


def in_window(created: Column, closed: Column, start: str | None) -> Column:
    """Created on/after start, or closed on/after start."""
    s = start_date(start)
    return (F.to_date(created) >= s) | (F.to_date(closed) >= s)


# --------------------------------------------------------------------------- links


def deal_link_values(task_links: DataFrame) -> DataFrame:
    """Distinct (task_id, value) of CRM-field deal links."""
    return task_links.filter(is_crm_deal_link()).select("task_id", "value").distinct()


def single_link_tasks(task_links: DataFrame) -> DataFrame:
    """Tasks with exactly one distinct CRM deal-link value, and the deal it names.

    A value with non-digits after ``D_`` leaves deal_id NULL: the task is
    single-linked but belongs to no deal.  Multi-linked tasks are dropped
    wholesale; their time is not reallocated.
    """
    # one distinct value <=> min = max: a single exchange with partial aggregation,
    # instead of the two exchanges of a DISTINCT aggregate
    per_task = (
        task_links.filter(is_crm_deal_link())
        .groupBy("task_id")
        .agg(F.min("value").alias("value"), F.max("value").alias("_max"))
        .filter(F.col("value") == F.col("_max"))
    )
    return per_task.select("task_id", parse_deal_id("value").alias("deal_id"))


def multi_deal_tasks(task_links: DataFrame) -> DataFrame:
    """Tasks with more than one distinct CRM deal-link value."""
    return (
        task_links.filter(is_crm_deal_link())
        .groupBy("task_id")
        .agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
        .filter(F.col("_min") != F.col("_max"))
        .select("task_id")
    )


def deal_linked_tasks(task_links: DataFrame) -> DataFrame:
    """Tasks with at least one CRM deal-link value (single or multiple)."""
    return task_links.filter(is_crm_deal_link()).select("task_id").distinct()


def any_field_deal_tasks(task_links: DataFrame) -> DataFrame:
    """Tasks with a ``D_`` value on any field."""
    return task_links.filter(is_deal_value()).select("task_id").distinct()


# --------------------------------------------------------------------------- entries


def distinct_entries(time_entries: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per entry_id.  Repeated rows are copies, so any copy will do."""
    df = time_entries if cols is None else time_entries.select(*cols)
    return df.dropDuplicates(["entry_id"])


def worked_entries(time_entries: DataFrame, start: str | None) -> DataFrame:
    """Entries with positive duration created on or after start (repeats kept)."""
    return time_entries.filter(
        (F.col("seconds") > 0) & (F.to_date("created_date") >= start_date(start))
    )


def linked_entries(time_entries: DataFrame, task_links: DataFrame, start: str | None = None) -> DataFrame:
    """Entries of single-linked tasks with a parsed deal id, one row per entry_id."""
    tasks = single_link_tasks(task_links).filter(F.col("deal_id").isNotNull())
    entries = worked_entries(time_entries, start).select(
        "entry_id", "task_id", "user_id", "seconds", "created_date"
    )
    joined = entries.join(tasks, "task_id")
    # Copies of an entry share its task, so (task_id, entry_id) dedupes on the
    # join's task_id partitioning without another exchange.
    deduped = joined.dropDuplicates(["task_id", "entry_id"])
    return deduped.select(
        "entry_id", "deal_id", "task_id", "user_id", "seconds",
        F.to_date("created_date").alias("work_date"),
    )


def deal_time_rollup(entries: DataFrame) -> DataFrame:
    """Per-deal time columns from linked entries (entry_id, deal_id, task_id, user_id, seconds, work_date)."""
    per_task = entries.groupBy("deal_id", "task_id").agg(
        F.count("*").alias("n"),
        F.sum("seconds").alias("s"),
        F.max("seconds").alias("mx"),
        F.min("work_date").alias("d0"),
        F.max("work_date").alias("d1"),
    )
    per_deal = per_task.groupBy("deal_id").agg(
        F.count("*").alias("n_tasks"),
        F.sum("n").alias("n_entries"),
        F.round(F.sum("s").cast("double") / 60.0, 2).alias("minutes_total"),
        F.round(F.max("mx").cast("double") / 60.0, 2).alias("minutes_max_entry"),
        F.min("d0").alias("first_entry_on"),
        F.max("d1").alias("last_entry_on"),
    )
    employees = (
        entries.select("deal_id", "user_id").distinct()
        .groupBy("deal_id").agg(F.count("*").alias("n_employees"))
    )
    return per_deal.join(employees, "deal_id").select(
        "deal_id", "n_tasks", "n_entries", "n_employees", "minutes_total",
        "minutes_max_entry", "first_entry_on", "last_entry_on",
    )


def approx_deal_time_rollup(entries: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per-deal roll-up with sketch-based distinct counts of tasks and employees.

    HLL sketches (lgConfigK 12, relative standard error about 1.6 %) are
    mergeable partial aggregates, so the count never needs a per-deal distinct
    set or a second shuffle; small cardinalities stay in the sketch's exact
    list mode.  Entry count and minutes stay exact.
    """
    return entries.groupBy("deal_id").agg(
        F.count("*").alias("n_entries"),
        F.round(F.sum("seconds").cast("double") / 60.0, 2).alias("minutes_total"),
        F.hll_sketch_estimate(F.hll_sketch_agg("task_id", lg_config_k)).alias("n_tasks_approx"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("n_employees_approx"),
    )


# --------------------------------------------------------------------------- facts

DEAL_FACT_COLUMNS = [
    "deal_id", "category_id", "pipeline", "stage_id", "stage", "semantics", "closed",
    "company_id", "owner_id", "process", "fiscal_year", "period", "filing_type",
    "created_on", "closed_on", "customer_age_days", "n_tasks", "n_entries", "n_employees",
    "minutes_total", "minutes_max_entry", "first_entry_on", "last_entry_on",
]


def deal_facts(
    crm_deals: DataFrame,
    deal_categories: DataFrame,
    deal_stages: DataFrame,
    deal_fields: DataFrame,
    field_enums: DataFrame,
    companies: DataFrame,
    task_links: DataFrame,
    time_entries: DataFrame,
    start: str | None = None,
    check_keys: bool = True,
) -> DataFrame:
    """Current state of every deal created or closed since `start`, with labels and time."""
    stages_distinct = deal_stages.distinct()
    if check_keys:
        # one job: every dimension key must be unique (no join fan-out), and the
        # row counts are the proven bounds for the broadcasts below
        sizes = audit_dimensions([
            (deal_categories, ["category_id"], "deal_categories"),
            (stages_distinct, ["entity_id", "status_id"], "deal_stages"),
            (field_enums, ["enum_id"], "field_enums"),
            (companies, ["company_id"], "companies"),
            (deal_fields, ["deal_id"], "deal_fields"),
        ])

        def dim(df, name):
            return broadcast_within(df, sizes[name])
    else:
        def dim(df, name):
            return bounded_broadcast(df)

    deals = current_deals(crm_deals).filter(in_window(F.col("date_create"), F.col("closedate"), start))

    cats = dim(deal_categories.select("category_id", F.col("name").alias("cat_name")), "deal_categories")
    stages = dim(
        stages_distinct.select(
            F.col("entity_id").alias("st_entity"), F.col("status_id").alias("st_status"),
            F.col("name").alias("stage"), "semantics",
        ),
        "deal_stages",
    )
    enums = dim(field_enums.select("enum_id", "value"), "field_enums")
    comp = companies.select("company_id", F.to_date("date_create").alias("company_created_on"))

    df = (
        deals.join(cats, "category_id", "left")
        .withColumn("_entity", stage_entity(F.col("category_id")))
        .join(stages, (F.col("_entity") == F.col("st_entity")) & (F.col("stage_id") == F.col("st_status")), "left")
        .join(deal_fields, "deal_id", "left")
    )
    for _fid, (src, label) in ENUM_FIELDS.items():
        e = enums.select(F.col("enum_id").alias(f"_{label}_id"), F.col("value").alias(label))
        df = df.join(e, F.col(src) == F.col(f"_{label}_id"), "left")
    df = df.join(comp, "company_id", "left")

    rollup = deal_time_rollup(linked_entries(time_entries, task_links, start))
    df = df.join(rollup, "deal_id", "left")

    return df.select(
        "deal_id",
        "category_id",
        pipeline_label(F.col("cat_name"), F.col("category_id")).alias("pipeline"),
        "stage_id",
        "stage",
        "semantics",
        F.coalesce(F.col("closed"), F.lit("N")).alias("closed"),
        "company_id",
        F.col("assigned_by_id").alias("owner_id"),
        "process",
        "fiscal_year",
        "period",
        "filing_type",
        F.to_date("date_create").alias("created_on"),
        F.to_date("closedate").alias("closed_on"),
        F.datediff(F.to_date("date_create"), F.col("company_created_on")).cast("int").alias("customer_age_days"),
        F.coalesce("n_tasks", F.lit(0)).cast("bigint").alias("n_tasks"),
        F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce("n_employees", F.lit(0)).cast("bigint").alias("n_employees"),
        F.coalesce("minutes_total", F.lit(0.0)).alias("minutes_total"),
        F.coalesce("minutes_max_entry", F.lit(0.0)).alias("minutes_max_entry"),
        "first_entry_on",
        "last_entry_on",
    )


def target_population(facts: DataFrame, pipeline: str = TARGET_PIPELINE) -> DataFrame:
    """Closed deals with time in the target pipeline (won or lost)."""
    return facts.filter(
        (F.col("pipeline") == pipeline) & (F.col("closed") == "Y") & (F.col("minutes_total") > 0)
    )
