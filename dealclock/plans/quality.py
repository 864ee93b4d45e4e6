"""Phase 2 jobs: data quality and exploratory summaries of the deal facts.

The exploratory population is closed deals with time in the target pipeline,
won or lost (the model population later also requires a win).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealclock.operators.distribution import (
    ALL_LABEL,
    box_stats,
    equal_width_histogram,
    quantile_summary,
    top_keys,
)
from dealclock.operators.extract import TARGET_PIPELINE, target_population
from dealclock.operators.gates import Criterion, gate, pass_if
from dealclock.plans.context import context
from dealclock.plans.discovery import rounding_bias


def _facts(spark, data_dir, start=None, seed=42):
    return context(spark, data_dir, start, seed).deal_facts()


def _pipeline_facts(spark, data_dir, start=None, seed=42, pipeline=TARGET_PIPELINE):
    return _facts(spark, data_dir, start, seed).filter(F.col("pipeline") == pipeline)


def _population(spark, data_dir, start=None, seed=42, pipeline=TARGET_PIPELINE):
    return target_population(_facts(spark, data_dir, start, seed), pipeline)


def quarter_label(d) -> F.Column:
    """'YYYYQn' of a date."""
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def coverage_by_creation_year(spark: SparkSession, data_dir: str, start: str | None = None,
                              seed: int = 42) -> DataFrame:
    """Per creation year in the target pipeline: deals, closed, with time, hours."""
    f = _pipeline_facts(spark, data_dir, start, seed)
    return (
        f.groupBy(F.year("created_on").alias("year"))
        .agg(
            F.count("*").alias("n_deals"),
            F.count_if(F.col("closed") == "Y").alias("n_closed"),
            F.count_if(F.col("minutes_total") > 0).alias("n_with_time"),
            (F.sum("minutes_total") / 60.0).alias("hours"),
        )
        .withColumn("pct_with_time", F.col("n_with_time") * 100.0 / F.col("n_deals"))
    )


def minutes_distribution_by_process(spark: SparkSession, data_dir: str, start: str | None = None,
                                    seed: int = 42) -> DataFrame:
    """Quantile summary of deal minutes per process and overall, with the tail ratio."""
    s = quantile_summary(_population(spark, data_dir, start, seed), "process", "minutes_total")
    cols = ["p25", "median", "p75", "p90", "p99", "max"]
    s = s.select("process", "n", *[F.round(c, 1).alias(c) for c in cols])
    return s.withColumn("tail_ratio", F.try_divide(F.col("p99"), F.when(F.col("median") != 0, F.col("median"))))


def approx_process_quantiles(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                             accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quantiles per process (rank error within n/accuracy); n and max exact."""
    return quantile_summary(_population(spark, data_dir, start, seed), "process", "minutes_total",
                            approx_accuracy=accuracy)


def censoring_table(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Closed flag crossed with outcome in the target pipeline."""
    from pyspark.sql.window import Window
    f = _pipeline_facts(spark, data_dir, start, seed)
    g = f.groupBy("closed", F.coalesce("semantics", F.lit("(in progress)")).alias("outcome")).agg(
        F.count("*").alias("n_deals"), F.count_if(F.col("minutes_total") > 0).alias("n_with_time")
    )
    return g.withColumn("pct_of_all", F.col("n_deals") * 100.0 / F.sum("n_deals").over(Window.partitionBy()))


def quarterly_seasonality(spark: SparkSession, data_dir: str, start: str | None = None,
                          seed: int = 42, k: int = 8) -> DataFrame:
    """Closed deals per closing quarter for the k most frequent processes, zero-filled."""
    pop = _population(spark, data_dir, start, seed).filter(F.col("closed_on").isNotNull()).withColumn(
        "quarter", quarter_label(F.col("closed_on"))
    )
    top = top_keys(pop, "process", k)
    quarters = pop.select("quarter").distinct()
    counts = pop.join(F.broadcast(top), "process").groupBy("quarter", "process").agg(F.count("*").alias("n"))
    return (
        quarters.crossJoin(F.broadcast(top))
        .join(counts, ["quarter", "process"], "left")
        .select("quarter", "process", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_deals"))
    )


def employee_concentration(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Per employee: target deals worked, hours and share; plus the multi-employee share."""
    ctx = context(spark, data_dir, start, seed)
    pop = target_population(ctx.deal_facts())
    stats = pop.agg(
        F.count("*").alias("_n_target"),
        (F.avg((F.col("n_employees") > 1).cast("double")) * 100.0).alias("multi_employee_pct"),
    )
    entries = ctx.linked_entries().join(pop.select("deal_id"), "deal_id", "left_semi")
    per_user = entries.groupBy("user_id").agg(
        F.count_distinct("deal_id").alias("n_deals"), (F.sum("seconds") / 3600.0).alias("hours")
    )
    return per_user.crossJoin(F.broadcast(stats)).select(
        "user_id", "n_deals", "hours",
        (F.col("n_deals") * 100.0 / F.col("_n_target")).alias("pct_of_deals"),
        (F.col("n_deals") < 30).alias("few_deals"),
        "multi_employee_pct",
    )


def life_span_summary(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Quantiles of deal life span and of the first-to-last entry span, in days."""
    pop = _population(spark, data_dir, start, seed)
    spans = pop.select(F.explode(F.array(
        F.struct(F.lit("life").alias("measure"), F.datediff("closed_on", "created_on").alias("days")),
        F.struct(F.lit("entry_span").alias("measure"), F.datediff("last_entry_on", "first_entry_on").alias("days")),
    )).alias("m")).select("m.*").filter(F.col("days").isNotNull())
    q = [0.25, 0.5, 0.75, 0.9, 0.99]
    names = ["p25", "median", "p75", "p90", "p99"]
    return spans.groupBy("measure").agg(
        F.count("*").alias("n"), F.percentile("days", q).alias("_q"), F.max("days").alias("_mx")
    ).select("measure", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
             F.col("_mx").cast("double").alias("max"))


def entries_outside_deal_life(spark: SparkSession, data_dir: str, start: str | None = None,
                              seed: int = 42) -> DataFrame:
    """Linked entries dated before their deal's creation or after its closing."""
    ctx = context(spark, data_dir, start, seed)
    f = ctx.deal_facts().select("deal_id", "created_on", "closed_on")
    e = ctx.linked_entries().select("entry_id", "deal_id", "work_date").join(f, "deal_id")
    before = F.col("work_date") < F.col("created_on")
    after = F.col("closed_on").isNotNull() & (F.col("work_date") > F.col("closed_on"))
    return e.filter(before | after).select(
        "entry_id", "deal_id", "work_date",
        F.when(before, "before").otherwise("after").alias("side"),
        F.when(before, F.datediff("created_on", "work_date")).otherwise(F.datediff("work_date", "closed_on"))
        .cast("int").alias("days_out"),
    )


def coherence_battery(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                      window_start: str = "2025-01-01") -> DataFrame:
    """Target-pipeline deals failing simple coherence rules, with base and share."""
    f = _pipeline_facts(spark, data_dir, start, seed)
    closed = F.col("closed") == "Y"
    timed = F.col("minutes_total") > 0
    checks = [
        ("closed_zero_time", closed & (F.col("minutes_total") == 0), closed),
        ("over_480_min", F.col("minutes_total") > 480, timed),
        ("under_1_min", timed & (F.col("minutes_total") < 1), timed),
        ("closed_out_of_window", F.col("closed_on") < F.lit(window_start).cast("date"), closed),
        ("no_customer", F.col("company_id").isNull(), F.lit(True)),
    ]
    wide = f.agg(*[
        a for name, cond, base in checks
        for a in (F.count_if(cond & base).alias(f"n_{name}"), F.count_if(base).alias(f"b_{name}"))
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"n_{name}").alias("n"), F.col(f"b_{name}").alias("base"))
        for name, _c, _b in checks
    ])).alias("r")
    return wide.select(rows).select(
        "r.check_name", "r.n", "r.base", F.try_divide(F.col("r.n") * 100.0, F.col("r.base")).alias("pct")
    )


def log_minutes_histogram(spark: SparkSession, data_dir: str, start: str | None = None,
                          seed: int = 42, bins: int = 60) -> DataFrame:
    """Equal-width histogram of ln(1 + minutes) between the observed extremes."""
    pop = _population(spark, data_dir, start, seed).select(F.log1p("minutes_total").alias("v"))
    return equal_width_histogram(pop, "v", bins)


def process_box_stats(spark: SparkSession, data_dir: str, start: str | None = None,
                      seed: int = 42, k: int = 12) -> DataFrame:
    """Box-plot statistics of minutes for the k most frequent processes."""
    pop = _population(spark, data_dir, start, seed)
    top = top_keys(pop, "process", k)
    return box_stats(pop.join(F.broadcast(top), "process"), "process", "minutes_total")


def monthly_closings(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Closed deals with time per closing month, with hours."""
    pop = _population(spark, data_dir, start, seed).filter(F.col("closed_on").isNotNull())
    return pop.groupBy(F.trunc("closed_on", "month").alias("month")).agg(
        F.count("*").alias("n_deals"), (F.sum("minutes_total") / 60.0).alias("hours")
    )


def quality_gate(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Phase-2 gate: enough non-round durations, tail ratio, one process with 100 cases."""
    rb = rounding_bias(spark, data_dir).agg(F.coalesce(F.max("non_round_pct"), F.lit(0.0)).alias("non_round_pct"))
    dist = minutes_distribution_by_process(spark, data_dir, start, seed)
    d = dist.agg(
        F.max(F.when(F.col("process") == ALL_LABEL, F.col("tail_ratio"))).alias("tail_ratio"),
        F.coalesce(F.max(F.when(F.col("process") != ALL_LABEL, F.col("n"))), F.lit(0)).alias("max_process_cases"),
    )
    return gate(rb.crossJoin(d), [
        Criterion("non_round_pct", "> 10", "non_round_pct", pass_if(lambda v: v > 10)),
        Criterion("tail_ratio", "> 10 confirms log target and MAE", "tail_ratio",
                  pass_if(lambda v: v > 10, otherwise="info")),
        Criterion("max_process_cases", ">= 100", "max_process_cases", pass_if(lambda v: v >= 100)),
    ])


def employee_count_distribution(spark: SparkSession, data_dir: str, start: str | None = None,
                                seed: int = 42) -> DataFrame:
    """How many target deals were worked by 1, 2, 3... distinct employees, with shares."""
    from pyspark.sql.window import Window
    pop = _population(spark, data_dir, start, seed)
    d = pop.groupBy("n_employees").agg(F.count("*").alias("n_deals"))
    return d.withColumn("pct_of_deals", F.col("n_deals") * 100.0 / F.sum("n_deals").over(Window.partitionBy()))
