"""Single entry point that runs every phase in order and reports every gate.

Each phase's outputs are written to the workspace before its gate is judged,
so a rerun after a stop resumes at the first phase whose outputs are missing
(completed outputs are read back, not recomputed).  A failed blocking gate
stops the run; later phases do not run and have no rows in the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dealclock.plans import anomaly_jobs, extraction, feature_jobs, model_jobs, quality
from dealclock.plans.context import context

# (phase, gate name, gate job, outputs the phase writes first, blocking criteria)
PHASES = [
    (1, "extraction_gate", extraction.extraction_gate, ["deal_facts"], ["rows"]),
    (2, "quality_gate", quality.quality_gate, [], []),
    (3, "feature_gate", feature_jobs.feature_gate, ["feature_table"], ["rows", "forbidden"]),
    (5, "model_gate", model_jobs.model_gate, ["predictions"], []),
    (6, "anomaly_gate", anomaly_jobs.anomaly_gate, ["anomaly_scores"], []),
]

REPORT_SCHEMA = ("phase int, gate string, criterion string, threshold string, value double, result string, "
                 "ran_at timestamp")


class BlockingGateFailed(RuntimeError):
    pass


def _write_outputs(spark: SparkSession, data_dir: str, start: str | None, seed: int, phase: int) -> None:
    ctx = context(spark, data_dir, start, seed)
    if phase == 1:
        ctx.deal_facts()
    elif phase == 3:
        feature_jobs.feature_table(spark, data_dir, start, seed)
    elif phase == 5:
        model_jobs.predictions_table(spark, data_dir, start, seed)
    elif phase == 6:
        anomaly_jobs.anomaly_scores(spark, data_dir, start, seed)
        anomaly_jobs.blind_review_sample(spark, data_dir, start, seed=seed)


def run_all(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42,
            raise_on_block: bool = True) -> DataFrame:
    """Run phases 1-6 in order; return the gate report (phase, gate, criterion, ..., ran_at)."""
    ctx = context(spark, data_dir, start, seed)
    ran_at = dt.datetime.now().replace(microsecond=0)
    rows = []
    blocked = None
    for phase, name, job, _outputs, blocking in PHASES:
        _write_outputs(spark, data_dir, start, seed, phase)
        marker = f"gate_phase_{phase}"
        g = ctx.ws.materialize(marker, lambda job=job: job(spark, data_dir, start, seed))
        got = g.collect()
        rows += [(phase, name, r.criterion, r.threshold, r.value, r.result, ran_at) for r in got]
        failed = [r.criterion for r in got if r.criterion in blocking and r.result != "pass"]
        if failed:
            blocked = f"phase {phase} ({name}): blocking criteria failed: {', '.join(failed)}"
            break
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    ctx.ws.write("gate_report", report)
    if blocked and raise_on_block:
        raise BlockingGateFailed(blocked)
    return report


def gate_report(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Gate rows of every phase that ran, in phase order (the run stops at a blocking failure)."""
    return run_all(spark, data_dir, start, seed, raise_on_block=False)
