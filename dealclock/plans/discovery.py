"""Discovery jobs: what the source tables hold before any business rule.

These read the raw tables directly (repeats kept where stated) to size the
data, list catalogues and expose how links and durations really look.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealclock.functions.links import is_crm_deal_link, is_deal_value, link_prefix
from dealclock.operators import extract
from dealclock.plans.context import context
from dealclock.session import bounded_broadcast
from dealclock.sources.schemas import SOURCE_TABLES
from dealclock.sources.tables import read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and row count (repeats included) of every expected source table."""
    parts = []
    for name in SOURCE_TABLES:
        try:
            df = read_table(spark, data_dir, name)
            parts.append(df.agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "n_rows"))
        except AnalysisException:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(False).alias("present"),
                F.lit(None).cast("bigint").alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deals_per_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deals per pipeline and creation year with the closed count and share."""
    ctx = context(spark, data_dir)
    cats = bounded_broadcast(ctx.src.deal_categories.select("category_id", F.col("name").alias("cat_name")))
    d = ctx.current_deals().join(cats, "category_id", "left")
    return (
        d.groupBy("category_id", extract.pipeline_label(F.col("cat_name"), F.col("category_id")).alias("pipeline"),
                  F.year("date_create").alias("year"))
        .agg(F.count("*").alias("n_deals"), F.count_if(F.col("closed") == "Y").alias("n_closed"))
        .withColumn("pct_closed", F.col("n_closed") * 100.0 / F.col("n_deals"))
    )


def custom_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enum values of the four deal custom fields and how many deals use each."""
    s = context(spark, data_dir).src
    used = s.deal_fields.select(F.explode(F.array(*[
        F.struct(F.lit(fid).cast("bigint").alias("user_field_id"), F.col(col).alias("enum_id"))
        for fid, (col, _label) in extract.ENUM_FIELDS.items()
    ])).alias("u")).select("u.*").filter(F.col("enum_id").isNotNull())
    counts = used.groupBy("user_field_id", "enum_id").agg(F.count("*").alias("n_deals"))
    enums = s.field_enums.withColumn(
        "n_values_in_field", F.count("*").over(Window.partitionBy("user_field_id"))
    )
    return enums.join(counts, ["user_field_id", "enum_id"], "left").select(
        "user_field_id", "enum_id", "value", "sort", "n_values_in_field",
        F.coalesce("n_deals", F.lit(0)).cast("bigint").alias("n_deals"),
    )


def link_prefix_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity prefixes of all link values per field: link rows and distinct tasks."""
    links = context(spark, data_dir).src.task_links
    return (
        links.withColumn("prefix", link_prefix("value"))
        .groupBy("field_id", "prefix")
        .agg(F.count("*").alias("n_links"), F.count_distinct("task_id").alias("n_tasks"))
    )


def links_per_task_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tasks carry 1, 2, ... deal-link rows (any field, repeats counted)."""
    links = context(spark, data_dir).src.task_links
    per_task = links.filter(is_deal_value()).groupBy("task_id").agg(F.count("*").alias("n_links"))
    return per_task.groupBy("n_links").agg(F.count("*").alias("n_tasks"))


def raw_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time reached through entry -> task -> deal per pipeline, no single-deal rule.

    Repeated links, and the entries of one person on one task, are counted before
    they meet, so no joined row stands for a single entry.
    """
    ctx = context(spark, data_dir)
    s = ctx.src
    links = s.task_links.filter(F.col("value").rlike(r"^D_[0-9]+\z")).select(
        "task_id", F.substring("value", 3, 1 << 20).try_cast("bigint").alias("deal_id")
    ).filter(F.col("deal_id").isNotNull()).groupBy("task_id", "deal_id").agg(F.count("*").alias("_links"))
    cats = bounded_broadcast(s.deal_categories.select("category_id", F.col("name").alias("cat_name")))
    deals = ctx.current_deals().select("deal_id", "category_id").join(cats, "category_id", "left").select(
        "deal_id", extract.pipeline_label(F.col("cat_name"), F.col("category_id")).alias("pipeline")
    )
    entries = s.time_entries.groupBy("task_id", "user_id").agg(
        F.count("*").alias("_entries"), F.sum("seconds").alias("_seconds"))
    chain = links.join(deals, "deal_id").join(entries, "task_id")
    return (
        chain.groupBy("pipeline")
        .agg(
            F.count_distinct("deal_id").alias("n_deals"),
            F.count_distinct("task_id").alias("n_tasks"),
            F.count_distinct("user_id").alias("n_employees"),
            F.sum(F.col("_links") * F.col("_entries")).alias("n_entries"),
            F.sum(F.col("_links") * F.col("_seconds")).alias("_s"),
        )
        .select(
            "pipeline", "n_deals", "n_tasks", "n_employees", "n_entries",
            (F.col("_s") / 3600.0).alias("hours"),
            (F.col("_s") / 60.0 / F.col("n_deals")).alias("mean_minutes_per_deal"),
        )
    )


def raw_vs_dedup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked and unlinked hours under raw link-row counting and per-entry counting."""
    s = context(spark, data_dir).src
    # entries are counted by task before they meet the links, so no sorted copy of them is needed
    entries = s.time_entries.groupBy("task_id", "entry_id").agg(
        F.count("*").alias("_rows"), F.sum("seconds").alias("_all"), F.first("seconds").alias("_once"))
    tasks = entries.groupBy("task_id").agg(F.sum("_rows").alias("_rows"), F.sum("_all").alias("_all"),
                                           F.count("*").alias("_entries"), F.sum("_once").alias("_once"))
    links = s.task_links.groupBy("task_id").agg(F.count_if(is_deal_value()).alias("_links"),
                                                F.count_if(is_crm_deal_link()).alias("_crm_links"))
    # raw: one row per (entry row, deal-like link row of its task)
    times = F.greatest(F.col("_links"), F.lit(1))  # skips null
    state = lambda n: F.when(F.col(n) > 0, "with_deal").otherwise("without_deal").alias("link_state")
    rules = F.array(
        F.struct(F.lit("raw").alias("rule"), state("_links"), (F.col("_rows") * times).alias("_n"),
                 (F.col("_all") * times).alias("_s")),
        F.struct(F.lit("dedup").alias("rule"), state("_crm_links"), F.col("_entries").alias("_n"),
                 F.col("_once").alias("_s")))
    agg = tasks.join(links, "task_id", "left").select(F.inline(rules)).groupBy("rule", "link_state").agg(
        F.sum("_n").alias("n_entries"), F.sum("_s").alias("_s"))
    return agg.select(
        "rule", "link_state", "n_entries",
        (F.col("_s") / 3600.0).alias("hours"),
        F.try_divide(F.col("_s") * 100.0, F.sum("_s").over(Window.partitionBy("rule"))).alias("pct"),
    )


def rounding_bucket(seconds: str = "seconds"):
    """First matching roundness class of a duration in seconds."""
    s = F.col(seconds)
    return (
        F.when(s % 3600 == 0, "hour").when(s % 1800 == 0, "half_hour")
        .when(s % 900 == 0, "quarter").when(s % 300 == 0, "five_min").otherwise("not_round")
    )


def rounding_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of durations that are whole hours, half hours, quarters, five minutes or not round."""
    s = context(spark, data_dir).src
    e = extract.distinct_entries(s.time_entries.filter(F.col("seconds") > 0), ["entry_id", "seconds"])
    agg = e.groupBy(rounding_bucket().alias("bucket")).agg(F.count("*").alias("n_entries"))
    whole = Window.partitionBy()
    pct = F.col("n_entries") * 100.0 / F.sum("n_entries").over(whole)
    return agg.select("bucket", "n_entries", pct.alias("pct")).withColumn(
        "non_round_pct",
        F.coalesce(F.max(F.when(F.col("bucket") == "not_round", F.col("pct"))).over(whole), F.lit(0.0)),
    )


def stage_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage catalogue rows with their pipeline and the current deals in each."""
    ctx = context(spark, data_dir)
    counts = ctx.current_deals().groupBy("category_id", "stage_id").agg(F.count("*").alias("n"))
    st = ctx.src.deal_stages.withColumn(
        "category_id",
        F.when(F.col("entity_id") == "DEAL_STAGE", F.lit(0).cast("bigint"))
        .otherwise(F.regexp_extract("entity_id", r"^DEAL_STAGE_([0-9]+)$", 1).try_cast("bigint")),
    )
    return st.join(
        counts,
        (st.category_id == counts.category_id) & (st.status_id == counts.stage_id),
        "left",
    ).select(
        "entity_id", "status_id", "name", "semantics", st.category_id,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_current_deals"),
    )


def pipeline_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipelines in catalogue order with the current deals in each (unknown pipelines included)."""
    ctx = context(spark, data_dir)
    counts = ctx.current_deals().groupBy("category_id").agg(F.count("*").alias("n_current_deals"))
    cats = ctx.src.deal_categories.select("category_id", F.col("name").alias("cat_name"), "sort")
    return cats.join(counts, "category_id", "full_outer").select(
        "category_id", extract.pipeline_label(F.col("cat_name"), F.col("category_id")).alias("pipeline"), "sort",
        F.coalesce("n_current_deals", F.lit(0)).cast("bigint").alias("n_current_deals"),
    ).orderBy(F.col("sort").asc_nulls_last(), "category_id")
