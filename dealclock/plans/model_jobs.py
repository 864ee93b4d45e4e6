"""Phase 5 jobs: regression models of duration, their evaluation and the predictions table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealclock.operators.extract import TARGET_PIPELINE
from dealclock.operators import models
from dealclock.operators.features import split_label
from dealclock.operators.gates import Criterion, gate, pass_if
from dealclock.operators.ranking import group_row_number, shuffled_place
from dealclock.plans.baseline_jobs import baseline_fold_mae, baseline_predictions
from dealclock.plans.context import Context, context
from dealclock.plans.feature_jobs import feature_gate, workload_features


def linear_duration_model(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Linear regression of log minutes on planning features; test-year predictions."""
    return context(spark, data_dir, start, seed).model_output("pred_linear").select(
        "deal_id", "minutes_total", "prediction_min")


def boosted_duration_model(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                           pipeline: str = TARGET_PIPELINE) -> DataFrame:
    """Gradient-boosted trees on log minutes; test-year predictions."""
    return context(spark, data_dir, start, seed, pipeline).model_output("pred_boosted").select(
        "deal_id", "minutes_total", "prediction_min")


def control_model(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Boosted control model with owner group and employee count; test-year predictions."""
    return context(spark, data_dir, start, seed).model_output("pred_control").select(
        "deal_id", "minutes_total", "prediction_min")


def out_of_fold_predictions(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                            pipeline: str = TARGET_PIPELINE) -> DataFrame:
    """Boosted predictions for every training deal from a model that never saw its customer."""
    oof = context(spark, data_dir, start, seed, pipeline).oof()
    fold_mae = oof.groupBy("fold").agg(F.avg(F.abs(F.col("prediction_min") - F.col("minutes_total"))).alias("fold_mae"))
    return oof.join(F.broadcast(fold_mae), "fold").select("deal_id", "fold", "minutes_total", "prediction_min",
                                                          "fold_mae")


def quantile_intervals(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Predicted 10/50/90 % quantiles of minutes per test deal, by trees boosted on each quantile."""
    q = context(spark, data_dir, start, seed).model_output("pred_quantile")
    return q.select(
        "deal_id", "minutes_total", "q10_min", "q50_min", "q90_min",
        ((F.col("q10_min") <= F.col("minutes_total")) & (F.col("minutes_total") <= F.col("q90_min"))).alias("inside"),
    )


def quantile_interval_summary(spark: SparkSession, data_dir: str, start: str | None = None,
                              seed: int = 42) -> DataFrame:
    """Coverage of the 10-90 % interval and its median width on the test years."""
    q = quantile_intervals(spark, data_dir, start, seed)
    return q.agg(
        F.count("*").alias("n"),
        (F.avg(F.col("inside").cast("double")) * 100).alias("coverage_pct"),
        F.median(F.col("q90_min") - F.col("q10_min")).alias("median_width"),
    )


def model_comparison(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Test MAE of b1 and the three models, gain over b1, and folds won by the boosted model."""
    ctx = context(spark, data_dir, start, seed)
    ctx.ensure_models(("pred_linear", "pred_boosted", "pred_control", *ctx.OOF_OUTPUTS))
    b1 = baseline_predictions(spark, data_dir, start, seed).filter("split = 'test'").select(
        F.lit("b1").alias("model"), "minutes_total", F.col("b1").alias("prediction_min"))
    parts = [b1] + [
        ctx.model_output(n).select(F.lit(m).alias("model"), "minutes_total", "prediction_min")
        for m, n in (("linear", "pred_linear"), ("boosted", "pred_boosted"), ("control", "pred_control"))
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    mae = long.groupBy("model").agg(F.avg(F.abs(F.col("prediction_min") - F.col("minutes_total"))).alias("test_mae"))
    ref = mae.filter("model = 'b1'").select(F.col("test_mae").alias("_ref"))
    b1_folds = baseline_fold_mae(spark, data_dir, start, seed).filter("baseline = 'b1'").select(
        "fold", F.col("mae").alias("_b1"))
    boosted_folds = ctx.oof().groupBy("fold").agg(
        F.avg(F.abs(F.col("prediction_min") - F.col("minutes_total"))).alias("_bm"))
    won = boosted_folds.join(b1_folds, "fold").agg(F.count_if(F.col("_bm") < F.col("_b1")).cast("int").alias("_won"))
    return mae.crossJoin(ref).crossJoin(won).select(
        "model", "test_mae",
        F.try_divide((F.col("_ref") - F.col("test_mae")) * 100.0, F.col("_ref")).alias("improvement_pct"),
        F.when(F.col("model") == "boosted", F.col("_won")).alias("folds_won"),
    )


def permutation_importance(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                           repeats: int = 10) -> DataFrame:
    """Rise of the boosted model's log-scale test MAE when one planning feature is shuffled."""
    ctx = context(spark, data_dir, start, seed)
    return feature_importance(ctx.load_model("boosted"), ctx.test(), models.BOOSTED.features, repeats, seed)


def control_feature_importance(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                               repeats: int = 10) -> DataFrame:
    """The same for the control model: the rank of `owner_group` tells how much the deal's owner matters."""
    ctx = context(spark, data_dir, start, seed)
    return feature_importance(ctx.load_model("control"), ctx.test(), models.CONTROL.features, repeats, seed).select(
        "feature", "mean_drop", "rank")


def feature_importance(model: Transformer, test: DataFrame, names: Sequence[str], repeats: int = 10,
                       seed: int = 42) -> DataFrame:
    """Per feature, mean and spread over `repeats` shuffles of the rise in log-scale MAE, and its rank.

    In each repeat a row takes the feature's value of the row at a shuffled place, which
    it computes from its own place by id.  The shuffles depend on `seed` only, and all
    (feature, repeat) copies are scored by one transform.
    """
    placed = group_row_number(test, [], [F.col("deal_id")], "place").withColumn("place", F.col("place") - 1)
    plan = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(r).alias("rep")) for f in names for r in range(repeats)])
    copies = placed.select("*", F.explode(plan).alias("p")).select("*", "p.*").withColumn(
        "place", shuffled_place(F.col("place"), max(placed.count(), 1), F.lit(seed), F.col("feature"), F.col("rep")))
    donors = placed.select("place", *[F.col(f).alias(f"_d_{f}") for f in names])
    swapped = copies.join(donors, "place").withColumns(
        {f: F.when(F.col("feature") == f, F.col(f"_d_{f}")).otherwise(F.col(f)) for f in names})
    error = F.avg(F.abs(F.col("prediction") - F.col("y_log")))
    shuffled_mae = model.transform(swapped.drop("place", "p", *[f"_d_{f}" for f in names])).groupBy("feature", "rep").agg(
        error.alias("_mae"))
    drops = shuffled_mae.crossJoin(model.transform(test).agg(error.alias("_ref"))).withColumn(  # one row
        "drop", F.round(F.col("_mae") - F.col("_ref"), 12))
    agg = drops.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_samp("drop").alias("sd_drop"))
    return agg.withColumn("rank", F.rank().over(Window.orderBy(F.col("mean_drop").desc())).cast("int"))


def top_error_cases(spark: SparkSession, data_dir: str, start: str | None = None,
                    seed: int = 42, k: int = 2) -> DataFrame:
    """The k test deals with the largest absolute error of the boosted model."""
    ctx = context(spark, data_dir, start, seed)
    pred = ctx.model_output("pred_boosted").select("deal_id", "prediction_min")
    rows = ctx.test().join(pred, "deal_id").withColumn(
        "abs_error", F.abs(F.col("prediction_min") - F.col("minutes_total")))
    return rows.orderBy(F.col("abs_error").desc(), F.col("deal_id").asc()).limit(k).select(
        "deal_id", "process", "company_id", "minutes_total", "prediction_min", "abs_error",
        "customer_median_hist", "process_median_hist")


PREDICTION_COLUMNS = ["deal_id", "company_id", "process", "fiscal_year", "close_year", "minutes_total", "split",
                      "prediction_min", "q10_min", "q90_min"]


def build_predictions_table(ctx) -> DataFrame:
    ft = ctx.feature_table().select("deal_id", "company_id", "process", "fiscal_year", "close_year", "minutes_total")
    ctx.ensure_models(("pred_boosted", "pred_quantile", *ctx.OOF_OUTPUTS))
    oof = ctx.oof().select("deal_id", "prediction_min")
    test = ctx.model_output("pred_boosted").select("deal_id", "prediction_min").join(
        ctx.model_output("pred_quantile").select("deal_id", "q10_min", "q90_min"), "deal_id", "left")
    preds = oof.withColumn("q10_min", F.lit(None).cast("double")).withColumn(
        "q90_min", F.lit(None).cast("double")).unionByName(test)
    return ft.join(preds, "deal_id", "left").withColumn("split", split_label()).select(*PREDICTION_COLUMNS)


def predictions_table(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                      pipeline: str = TARGET_PIPELINE) -> DataFrame:
    """OOF predictions for training deals, final predictions and intervals for test deals."""
    ctx = context(spark, data_dir, start, seed, pipeline)
    out = ctx.predictions()
    if not ctx.ws.done("out/predictions"):
        ctx.ws.publish("predictions", out, ["split"])
    return out


def prediction_scatter_data(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Real versus predicted minutes on the test years, up to the test 99th percentile."""
    p = context(spark, data_dir, start, seed).predictions().filter("split = 'test'")
    cap = p.agg(F.percentile("minutes_total", 0.99).alias("_cap"))
    return p.crossJoin(cap).filter(F.col("minutes_total") <= F.col("_cap")).select(
        "deal_id", "minutes_total", "prediction_min")


def customer_target_encoding(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                             leave_one_out: bool = False) -> DataFrame:
    """Per fold: mean log target of each customer over the other folds (fit and eval roles).

    Deals without a customer take the mean of all fitted rows.  With `leave_one_out`
    no row's value depends on its own target; it is null where no other row is left.
    """
    return customer_levels(context(spark, data_dir, start, seed).train_with_folds(), leave_one_out)


def customer_levels(train: DataFrame, leave_one_out: bool = False) -> DataFrame:
    """The encoding of `train` (deal_id, company_id, fold, y_log); see `customer_target_encoding`."""
    tr = train.select("deal_id", "company_id", "fold", "y_log")
    rows = tr.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(3)))).withColumn(
        "role", F.when(F.col("fold") == F.col("k"), "eval").otherwise("fit"))
    fit_rows = rows.filter("role = 'fit'")
    enc = fit_rows.filter(F.col("company_id").isNotNull()).groupBy("k", "company_id").agg(
        F.sum("y_log").alias("_s"), F.count("*").alias("_n"))
    glob = fit_rows.groupBy("k").agg(F.sum("y_log").alias("_all"), F.count("*").alias("_rows"))
    j = rows.join(enc, ["k", "company_id"], "left").join(F.broadcast(glob), "k")
    own = F.when(F.col("role") == "fit", F.lit(int(leave_one_out))).otherwise(F.lit(0))
    mean = lambda total, n: F.try_divide(F.col(total) - own * F.col("y_log"), F.col(n) - own)
    value = F.when(F.col("company_id").isNull(),
                   F.when(F.col("role") == "fit", mean("_all", "_rows"))).otherwise(mean("_s", "_n"))
    return j.select(F.col("k").alias("fold"), "deal_id", "role", value.alias("customer_te"))


WORKLOAD = ("deals_same_day", "deals_same_customer_day")


@dataclass(frozen=True)
class Variant:
    """The boosted model with features beyond the planning ones, or with training minutes capped at a quantile."""

    extra: tuple[str, ...] = ()
    cap: float | None = None


# Declared variants of the improvement loop, tried in this order.  The stop
# rule is fixed before any result is seen: stop at the first variant whose
# cross-validated MAE is at least 10 % below b1's; the best variant is chosen
# by cross-validation only, never by the test years.
IMPROVEMENT_VARIANTS = {
    "rare_processes_folded": Variant(),
    "workload": Variant(WORKLOAD),
    "workload_and_customer_level": Variant((*WORKLOAD, "customer_te")),
    "workload_tail_capped": Variant(WORKLOAD, cap=0.99),
}
IMPROVEMENT_TARGET_PCT = 10.0


def run_trials(names: Iterable[str], score: Callable[[str], float], reference: float, target_pct: float) -> list[tuple]:
    """Score variants in turn until one gains `target_pct` on `reference`; mark the best of those tried.

    Rows are (trial, variant, score, reference, gain_pct, target_reached, chosen).
    """
    log = []
    for trial, name in enumerate(names, start=1):
        value = float(score(name))
        gain = (reference - value) * 100.0 / reference if reference else None
        log.append((trial, name, value, float(reference), gain, gain is not None and gain >= target_pct))
        if log[-1][-1]:
            break
    best = min(log, key=lambda r: r[2], default=None)
    return [(*r, r is best) for r in log]


def _variant_predictions(ctx: Context, variants: Sequence[Variant], rows: DataFrame,
                         customer_levels: DataFrame) -> list[DataFrame]:
    """Out-of-fold predictions of each variant; caps and customer levels come from the fitted folds only.

    The folds of all variants are fitted together.
    """
    def one_fold(variant: Variant, k: int) -> tuple[models.ModelSpec, DataFrame, DataFrame]:
        spec = replace(models.with_seed(models.BOOSTED, ctx.seed), features=(*models.BOOSTED.features, *variant.extra))
        given = rows
        if "customer_te" in variant.extra:
            given = rows.join(customer_levels.filter(F.col("fold") == k).select("deal_id", "customer_te"), "deal_id")
        fit_rows = given.filter(F.col("fold") != k)
        if variant.cap:
            cap = fit_rows.agg(F.percentile("minutes_total", variant.cap)).first()[0]
            fit_rows = fit_rows.withColumn("y_log", F.log1p(F.least(F.col("minutes_total"), F.lit(cap))))
        return spec, fit_rows, given.filter(F.col("fold") == k)

    folds = [one_fold(variant, k) for variant in variants for k in range(4)]
    fitted = models.fit_all([(spec, fit_rows) for spec, fit_rows, _ in folds])
    parts = [models.predict_minutes(model, others, ["deal_id", "fold", "minutes_total"])
             for model, (_, _, others) in zip(fitted, folds, strict=True)]
    return [reduce(DataFrame.unionByName, parts[i:i + 4]) for i in range(0, len(parts), 4)]


def improvement_trials(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Bounded improvement loop over declared variants, judged by customer-fold CV only."""
    ctx = context(spark, data_dir, start, seed)
    b1 = baseline_fold_mae(spark, data_dir, start, seed).filter("baseline = 'b1'").agg(F.avg("mae")).first()[0]

    def fold_mae(oof: DataFrame) -> DataFrame:
        return oof.groupBy("fold").agg(F.avg(F.abs(F.col("prediction_min") - F.col("minutes_total"))).alias("mae"))

    def cv_mae(name: str) -> float:
        if IMPROVEMENT_VARIANTS[name] == Variant():
            return ctx.ws.materialize(f"trial_{name}", lambda: fold_mae(ctx.oof())).agg(F.avg("mae")).first()[0]
        # the first of the further variants is fitted together with those after it
        todo = [n for n, v in IMPROVEMENT_VARIANTS.items() if v != Variant() and not ctx.ws.done(f"trial_{n}")]
        if todo:
            rows = ctx.ws.materialize("trial_rows", lambda: ctx.train_with_folds().join(
                workload_features(spark, data_dir, start, seed).select("deal_id", *WORKLOAD), "deal_id"))
            levels = customer_target_encoding(spark, data_dir, start, seed, leave_one_out=True)
            for n, oof in zip(todo, _variant_predictions(ctx, [IMPROVEMENT_VARIANTS[n] for n in todo], rows, levels), strict=True):
                ctx.ws.write(f"trial_{n}", fold_mae(oof))
        return ctx.ws.read(f"trial_{name}").agg(F.avg("mae")).first()[0]

    return spark.createDataFrame(
        run_trials(IMPROVEMENT_VARIANTS, cv_mae, b1, IMPROVEMENT_TARGET_PCT),
        "trial int, variant string, cv_mae double, b1_cv_mae double, gain_pct double, target_reached boolean, "
        "chosen boolean")


def model_gate(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Phase-5 gate: boosted gain over b1, folds won, no forbidden features."""
    comp = model_comparison(spark, data_dir, start, seed).filter("model = 'boosted'").select(
        F.col("improvement_pct").alias("test_gain"), F.col("folds_won").alias("folds_won"))
    forb = feature_gate(spark, data_dir, start, seed).filter("criterion = 'forbidden'").select(
        F.col("value").alias("forbidden"))
    return gate(comp.crossJoin(forb), [
        Criterion("test_gain", ">= 10", "test_gain", pass_if(lambda v: v >= 10)),
        Criterion("folds_won", ">= 3", "folds_won", pass_if(lambda v: v >= 3)),
        Criterion("forbidden", "= 0", "forbidden", pass_if(lambda v: v == 0)),
    ])


def fold_stability(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Per fold: MAE of b1, of the linear and of the boosted model, the boosted gain over b1 and who won."""
    ctx = context(spark, data_dir, start, seed)
    b1 = baseline_fold_mae(spark, data_dir, start, seed).filter("baseline = 'b1'").select(
        "fold", F.col("mae").alias("b1_mae"))
    error = F.avg(F.abs(F.col("prediction_min") - F.col("minutes_total")))
    boosted = ctx.oof().groupBy("fold").agg(error.alias("boosted_mae"))
    linear = ctx.oof(linear=True).groupBy("fold").agg(error.alias("linear_mae"))
    return b1.join(linear, "fold").join(boosted, "fold").select(
        "fold", "b1_mae", "linear_mae", "boosted_mae",
        F.try_divide((F.col("b1_mae") - F.col("boosted_mae")) * 100.0, F.col("b1_mae")).alias("gain_pct"),
        (F.col("boosted_mae") < F.col("b1_mae")).alias("boosted_wins"),
    )
