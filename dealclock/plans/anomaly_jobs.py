"""Phase 6 jobs: anomaly flags, their summaries, the blind expert sample and its contrast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealclock.operators.extract import TARGET_PIPELINE
from dealclock.operators import anomalies
from dealclock.operators.distribution import ALL_LABEL, equal_width_histogram, grouped_with_total
from dealclock.operators.gates import Criterion, gate, pass_if
from dealclock.operators.delivery import require_deliverable
from dealclock.plans.context import context


def anomaly_scores(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                   pipeline: str = TARGET_PIPELINE) -> DataFrame:
    """Test deals with residual, process sigma, z and the three-sigma flag."""
    ctx = context(spark, data_dir, start, seed, pipeline)
    return ctx.ws.materialize("anomaly_scores", lambda: anomalies.scores(ctx.predictions()))


def anomaly_summary_by_process(spark: SparkSession, data_dir: str, start: str | None = None,
                               seed: int = 42) -> DataFrame:
    """Flags by kind, sigma and flag rate per process, plus the overall row."""
    s = anomaly_scores(spark, data_dir, start, seed)
    out = grouped_with_total(s, "process", [
        F.count("*").alias("n"),
        F.count_if("flagged").alias("n_flagged"),
        F.count_if(F.col("kind") == "excess").alias("n_excess"),
        F.count_if(F.col("kind") == "deficit").alias("n_deficit"),
        F.first("sigma").alias("_sigma"),
        F.min("z_floor").alias("z_floor_min"),
        F.max("z_floor").alias("z_floor_max"),
    ])
    return out.select(
        "process", "n", "n_flagged", "n_excess", "n_deficit",
        F.when(F.col("process") != ALL_LABEL, F.col("_sigma")).alias("sigma"),
        (F.col("n_flagged") * 100.0 / F.col("n")).alias("flag_pct"),
        "z_floor_min", "z_floor_max",
    )


def log_scale_anomalies(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Flags on the log scale against a per-process sigma of log residuals."""
    return anomalies.log_scores(context(spark, data_dir, start, seed).predictions())


def interval_anomalies(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Test deals strictly outside their predicted 10-90 % interval."""
    return anomalies.interval_flags(context(spark, data_dir, start, seed).predictions())


def anomaly_definition_comparison(spark: SparkSession, data_dir: str, start: str | None = None,
                                  seed: int = 42) -> DataFrame:
    """Flag rate, manageability and overlap with the main definition, for three definitions."""
    z = anomaly_scores(spark, data_dir, start, seed).select("deal_id", "flagged")
    lg = log_scale_anomalies(spark, data_dir, start, seed).select("deal_id", "flagged_log")
    iv = interval_anomalies(spark, data_dir, start, seed).select("deal_id", "outside")
    j = z.join(lg, "deal_id", "left").join(iv, "deal_id", "left")
    defs = {"z_minutes": F.col("flagged"), "z_log": F.col("flagged_log"), "interval": F.col("outside")}
    wide = j.agg(F.count("*").alias("_n"), *[
        a for name, c in defs.items()
        for a in (F.count_if(F.coalesce(c, F.lit(False))).alias(f"f_{name}"),
                  F.count_if(F.coalesce(c, F.lit(False)) & F.col("flagged")).alias(f"o_{name}"))
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("definition"), F.col(f"f_{name}").alias("n_flagged"),
                 F.col(f"o_{name}").alias("overlap_with_z_minutes"))
        for name in defs
    ])).alias("r")
    return wide.select("_n", rows).select(
        "r.definition", "r.n_flagged",
        F.try_divide(F.col("r.n_flagged") * 100.0, F.col("_n")).alias("flag_pct"),
        (F.try_divide(F.col("r.n_flagged") * 100.0, F.col("_n")) < 5).alias("manageable"),
        "r.overlap_with_z_minutes",
    )


def _seeded_hash(seed: int, salt: str):
    return F.md5(F.concat_ws("|", F.col("deal_id").cast("string"), F.lit(str(seed)), F.lit(salt)))


def blind_review_sample(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                        size: int = 40, max_flagged: int = 20) -> DataFrame:
    """Shuffled blind sample of flagged and normal test deals; the answer key is written apart.

    Each side keeps its rows with the smallest seeded hash (a top-k per
    partition, merged), so drawing the sample never sorts the whole test set.
    """
    ctx = context(spark, data_dir, start, seed)

    def build() -> DataFrame:
        s = anomaly_scores(spark, data_dir, start, seed).select("deal_id", "flagged")
        ft = ctx.feature_table().select("deal_id", "process", "fiscal_year", "minutes_total")
        h = _seeded_hash(seed, "pick")
        flagged = s.filter("flagged").withColumn("_h", h).orderBy("_h").limit(max_flagged)
        normals = s.filter("not flagged").withColumn("_h", h).orderBy("_h").limit(size)
        n_flag = flagged.agg(F.count("*").alias("_nf"))
        normals = normals.withColumn("_r", F.row_number().over(Window.orderBy("_h"))).crossJoin(n_flag) \
            .filter(F.col("_r") <= F.lit(size) - F.col("_nf")).drop("_r", "_nf")
        picked = flagged.unionByName(normals).join(ft, "deal_id")
        return picked.select(
            F.row_number().over(Window.orderBy(_seeded_hash(seed, "order"))).cast("int").alias("position"),
            "deal_id", "process", "fiscal_year", F.round("minutes_total", 1).alias("minutes_total"), "flagged",
        )

    sample = ctx.ws.materialize(f"blind_sample_{size}_{seed}", build)
    if not ctx.ws.done(f"out/blind_sample_{size}_{seed}"):
        blind = require_deliverable("blind_review_sample", sample.drop("flagged"))
        ctx.ws.publish(f"blind_sample_{size}_{seed}", blind.orderBy("position"))
        key = sample.select("deal_id").join(anomaly_scores(spark, data_dir, start, seed), "deal_id").select(
            "deal_id", "flagged", "kind", "z", "prediction_min")
        ctx.ws.publish(f"blind_key_{size}_{seed}", key)
    return sample.drop("flagged")


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Latest row per deal by recorded_at (ties: higher verdict_id), verdict trimmed and lower-cased."""
    latest = verdicts.groupBy("deal_id").agg(
        F.max_by(F.struct("verdict_id", "verdict", "recorded_at"), F.struct("recorded_at", "verdict_id")).alias("s"),
        F.count("*").alias("n_verdicts"),
    )
    norm = F.lower(F.trim(F.col("s.verdict")))
    return latest.select("deal_id", F.col("s.verdict_id").alias("verdict_id"),
                         F.when(norm != "", norm).alias("verdict_norm"),
                         F.col("s.recorded_at").alias("recorded_at"), "n_verdicts")


def expert_contrast(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Confusion counts, agreement, precision and recall of the flags against the expert."""
    ctx = context(spark, data_dir, start, seed)
    v = latest_verdicts(ctx.src.expert_verdicts).filter(F.col("verdict_norm").isin("anomalo", "razonable"))
    j = v.join(anomaly_scores(spark, data_dir, start, seed).select("deal_id", "flagged"), "deal_id")
    pos = F.col("verdict_norm") == "anomalo"
    c = j.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("flagged") & pos).alias("tp"),
        F.count_if(F.col("flagged") & ~pos).alias("fp"),
        F.count_if(~F.col("flagged") & pos).alias("fn"),
        F.count_if(~F.col("flagged") & ~pos).alias("tn"),
    )
    return c.select(
        "n", "tp", "fp", "fn", "tn",
        F.try_divide((F.col("tp") + F.col("tn")) * 100.0, F.col("n")).alias("agreement_pct"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def z_histogram(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """z clipped to [-10, 10] in 80 bins of width 0.25 (empty bins included)."""
    s = anomaly_scores(spark, data_dir, start, seed).filter(F.col("z").isNotNull())
    clipped = s.select(F.least(F.greatest(F.col("z"), F.lit(-10.0)), F.lit(10.0)).alias("zc"))
    return equal_width_histogram(clipped, "zc", 80, -10.0, 10.0)


def top_flag_rate_processes(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
                            k: int = 15, min_n: int = 50) -> DataFrame:
    """The k processes with the highest flag rate among those with at least min_n deals."""
    s = anomaly_summary_by_process(spark, data_dir, start, seed)
    return (s.filter((F.col("process") != ALL_LABEL) & (F.col("n") >= min_n))
            .orderBy(F.col("flag_pct").desc(), F.col("n").desc(), F.col("process").asc())
            .limit(k).select("process", "n", "n_flagged", "flag_pct"))


def anomaly_gate(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Phase-6 gate: overall flag rate, review sample produced, expert contrast state."""
    rate = anomaly_summary_by_process(spark, data_dir, start, seed).filter(F.col("process") == ALL_LABEL).select(
        F.col("flag_pct").alias("flag_rate"))
    sample = blind_review_sample(spark, data_dir, start, seed).agg(F.count("*").alias("sample"))
    contrast = expert_contrast(spark, data_dir, start, seed).select(F.col("n").alias("contrast"))
    return gate(rate.crossJoin(sample).crossJoin(contrast), [
        Criterion("flag_rate", "< 5", "flag_rate", pass_if(lambda v: v < 5)),
        Criterion("sample", "> 0", "sample", pass_if(lambda v: v > 0)),
        Criterion("contrast", "> 0 reviewed (else pending)", "contrast",
                  pass_if(lambda v: v > 0, otherwise="pending")),
    ])
