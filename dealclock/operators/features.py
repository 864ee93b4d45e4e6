"""Leak-free modelling table: planning features known when a deal is created.

Population: won, closed deals with time in the target pipeline.  History
features look only at population deals closed strictly before the deal was
created, so no feature can see the deal's own outcome or any later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealclock.operators.extract import TARGET_PIPELINE
from dealclock.operators.history import as_of_history, inclusive_running_count

TRAIN_LAST_YEAR = 2025
RARE_OWNER_MIN = 30
OTHER_GROUP = "OTROS"

# The six ordered inclusion filters of the modelling population.
FUNNEL_STEPS = ["pipeline", "closed", "won", "has_time", "process", "close_date"]


def funnel_predicates(pipeline: str = TARGET_PIPELINE) -> list[tuple[str, Column]]:
    """Ordered inclusion filters; a NULL in a tested column fails the filter."""
    return [
        ("pipeline", F.col("pipeline") == pipeline),
        ("closed", F.col("closed") == "Y"),
        ("won", F.col("semantics") == "S"),
        ("has_time", F.col("minutes_total") > 0),
        ("process", F.col("process").isNotNull() & (F.trim("process") != "")),
        ("close_date", F.col("closed_on").isNotNull()),
    ]


def filter_funnel(facts: DataFrame, pipeline: str = TARGET_PIPELINE) -> DataFrame:
    """Rows before, dropped and after each ordered filter, in one aggregation pass."""
    preds = funnel_predicates(pipeline)
    running = F.lit(True)
    aggs = [F.count("*").alias("_k0")]
    for i, (_name, p) in enumerate(preds, start=1):
        running = running & F.coalesce(p, F.lit(False))
        aggs.append(F.count_if(running).alias(f"_k{i}"))
    wide = facts.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("filter_name"),
                 F.col(f"_k{i - 1}").alias("rows_before"), F.col(f"_k{i}").alias("rows_after"))
        for i, (name, _p) in enumerate(preds, start=1)
    ])).alias("r")
    return wide.select(rows).select(
        "r.step", "r.filter_name", "r.rows_before",
        (F.col("r.rows_before") - F.col("r.rows_after")).alias("rows_dropped"), "r.rows_after",
    )


def model_population(facts: DataFrame, pipeline: str = TARGET_PIPELINE) -> DataFrame:
    cond = F.lit(True)
    for _name, p in funnel_predicates(pipeline):
        cond = cond & F.coalesce(p, F.lit(False))
    return facts.filter(cond)


def fiscal_quarter(created: Column) -> Column:
    """Filing quarter: calendar quarter of (creation - 1 month), labelled '1T'..'4T'."""
    return F.concat(F.quarter(F.add_months(created, -1)).cast("string"), F.lit("T"))


def label_number(label: Column) -> Column:
    """A trimmed label as number, null if it is none.  (A cast alone reads '2024d' and '2024f' as numbers.)"""
    trimmed = F.trim(label)
    return F.when(trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), trimmed.try_cast("double"))


def declared_campaign(deals: DataFrame) -> DataFrame:
    """`deals` with the declared fiscal year as a number, the filing quarter and the month of creation."""
    return (deals.withColumn("fiscal_year", label_number(F.col("fiscal_year")))
            .withColumn("fiscal_quarter", fiscal_quarter(F.col("created_on")))
            .withColumn("creation_month", F.month("created_on").cast("string")))


def with_history(deals: DataFrame, past: DataFrame | None, median_strategy: str = "bucketed",
                 customer_median_strategy: str = "split") -> DataFrame:
    """`deals` with what earlier deals show about their customer, process and campaign.

    Earlier deals are those of `past`, or of `deals` themselves when it is None.
    `campaign_count` counts those created up to the same day.
    """
    campaign = inclusive_running_count(deals, ["process", "fiscal_year", "fiscal_quarter"], "created_on", past).select(
        F.col("process").alias("_c_process"), F.col("fiscal_year").alias("_c_year"),
        F.col("fiscal_quarter").alias("_c_quarter"), F.col("created_on").alias("_c_created"),
        F.col("n").alias("campaign_count"),
    )
    cust = as_of_history(deals, ["company_id"], "created_on", "closed_on", "minutes_total", customer_median_strategy,
                         past)
    proc = as_of_history(deals, ["process"], "created_on", "closed_on", "minutes_total", median_strategy, past)
    pair = as_of_history(deals, ["company_id", "process"], "created_on", "closed_on", None, past=past)
    return (
        deals.join(campaign, F.col("process").eqNullSafe(F.col("_c_process"))
                   & F.col("fiscal_year").eqNullSafe(F.col("_c_year"))
                   & F.col("fiscal_quarter").eqNullSafe(F.col("_c_quarter"))
                   & (F.col("created_on") == F.col("_c_created")), "left")
        .join(cust.withColumnsRenamed({"n_prior": "_cust_n", "median_prior": "customer_median_hist"}),
              ["company_id", "created_on"], "left")
        .join(proc.select("process", "created_on", F.col("median_prior").alias("process_median_hist")),
              ["process", "created_on"], "left")
        .join(pair.withColumnRenamed("n_prior", "_pair_n"), ["company_id", "process", "created_on"], "left")
        .withColumn("prior_customer_deals", F.coalesce(F.col("_cust_n"), F.lit(0)).cast("double"))
        .withColumn("first_time_customer_process",
                    F.when(F.coalesce(F.col("_pair_n"), F.lit(0)) == 0, 1.0).otherwise(0.0))
        .drop("_c_process", "_c_year", "_c_quarter", "_c_created", "_cust_n", "_pair_n")
    )


FEATURE_COLUMNS = [
    "deal_id", "company_id", "created_on", "closed_on", "close_year", "minutes_total", "y_log",
    "process", "fiscal_year", "fiscal_quarter", "creation_month", "customer_age_days",
    "prior_customer_deals", "customer_median_hist", "process_median_hist", "campaign_count",
    "first_time_customer_process", "owner_group", "n_employees",
]
METADATA_COLUMNS = ["deal_id", "company_id", "created_on", "closed_on", "close_year", "minutes_total", "y_log"]
CONTROL_COLUMNS = ["owner_group", "n_employees"]
PLANNING_FEATURES = [
    "process", "fiscal_year", "fiscal_quarter", "creation_month", "customer_age_days",
    "prior_customer_deals", "customer_median_hist", "process_median_hist", "campaign_count",
    "first_time_customer_process",
]
CATEGORICAL_FEATURES = ["process", "fiscal_quarter", "creation_month", "owner_group"]
NUMERIC_FEATURES = [
    "fiscal_year", "customer_age_days", "prior_customer_deals", "customer_median_hist",
    "process_median_hist", "campaign_count", "first_time_customer_process", "n_employees",
]
# Columns that are only known once a deal is finished; none may be a feature.
FORBIDDEN_FEATURES = [
    "n_tasks", "n_entries", "minutes_max_entry", "first_entry_on", "last_entry_on",
    "closed", "stage", "stage_id", "semantics",
]


def feature_table(facts: DataFrame, pipeline: str = TARGET_PIPELINE,
                  median_strategy: str = "bucketed", customer_median_strategy: str = "split", null_year: str = "pool",
                  owner_fit_on: str = "all") -> DataFrame:
    """One row per won target deal with planning features and the log target.

    null_year: "pool" counts deals with a missing fiscal year as one campaign
    year; "zero" gives them a campaign count of 0.  owner_fit_on: "all" folds
    owners with few deals counted over every row; "train" counts training
    rows only (close year up to the last training year).  Customers have few
    deals each and processes many, so their medians use different strategies
    (see `history`).
    """
    if null_year not in ("pool", "zero") or owner_fit_on not in ("all", "train"):
        raise ValueError(f"unknown option null_year={null_year!r} owner_fit_on={owner_fit_on!r}")
    pop = declared_campaign(model_population(facts, pipeline).select(
        "deal_id", "company_id", "owner_id", "process", "fiscal_year", "period", "created_on", "closed_on",
        "minutes_total", "customer_age_days", "n_employees",
    ))

    owner_rows = pop if owner_fit_on == "all" else pop.filter(F.year("closed_on") <= TRAIN_LAST_YEAR)
    owners = owner_rows.groupBy("owner_id").agg(F.count("*").alias("_owner_n"))
    df = with_history(pop, None, median_strategy, customer_median_strategy).join(owners, "owner_id", "left")
    # an owner first seen after the training years has no training rows
    owner_n = F.col("_owner_n") if owner_fit_on == "all" else \
        F.when(F.col("owner_id").isNotNull(), F.coalesce(F.col("_owner_n"), F.lit(0)))
    return df.select(
        "deal_id",
        "company_id",
        "created_on",
        "closed_on",
        F.year("closed_on").alias("close_year"),
        "minutes_total",
        F.log1p("minutes_total").alias("y_log"),
        "process",
        "fiscal_year",
        "fiscal_quarter",
        "creation_month",
        "customer_age_days",
        "prior_customer_deals",
        "customer_median_hist",
        "process_median_hist",
        (F.when(F.col("fiscal_year").isNull(), F.lit(0)).otherwise(F.col("campaign_count"))
         if null_year == "zero" else F.col("campaign_count")).cast("bigint").alias("campaign_count"),
        "first_time_customer_process",
        F.when(owner_n < RARE_OWNER_MIN, F.lit(OTHER_GROUP))
        .otherwise(F.col("owner_id").cast("string")).alias("owner_group"),
        "n_employees",
    )


def forbidden_features(columns: list[str], forbidden: list[str] = FORBIDDEN_FEATURES) -> list[str]:
    """Forbidden post-outcome columns present among feature or control columns."""
    allowed_meta = set(METADATA_COLUMNS) | {"n_employees"}
    return [c for c in columns if c in set(forbidden) and c not in allowed_meta]


def assert_no_forbidden(df: DataFrame) -> None:
    bad = forbidden_features(df.columns)
    if bad:
        raise ValueError(f"feature table carries post-outcome columns: {bad}")


def is_train(close_year: str = "close_year", last_train_year: int = TRAIN_LAST_YEAR) -> Column:
    return F.col(close_year) <= last_train_year


def split_label(close_year: str = "close_year", last_train_year: int = TRAIN_LAST_YEAR) -> Column:
    return F.when(is_train(close_year, last_train_year), "train").otherwise("test")

