"""Per-input job context: the source tables plus the written phase outputs.

Jobs share phase outputs through a `Workspace`: the deal fact table, the
feature table, model predictions and anomaly scores are computed once per
input and parameters, written as Parquet, and read back by every later job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealclock.operators import extract, features
from dealclock.operators import models
from dealclock.operators.delivery import require_deliverable
from dealclock.operators.folds import assign_folds
from dealclock.plans.workspace import Workspace, input_stamp
from dealclock.sources.schemas import SOURCE_SCHEMAS
from dealclock.sources.tables import Sources, table_path

DEFAULT_SEED = 42
CONTRACT_TABLES = ("crm_deals", "time_entries", "task_links", "deal_fields")


def check_source_contracts(spark: SparkSession, data_dir: str, tables=CONTRACT_TABLES) -> None:
    """Stop before anything is written when a stored table breaks its schema contract."""
    from dealclock.plans.scan_jobs import schema_differences
    diffs = []
    for t in tables:
        diffs += schema_differences(t, spark.read.parquet(table_path(data_dir, t)).schema, SOURCE_SCHEMAS[t])
    if diffs:
        raise ValueError(f"schema contract failed: {diffs}")


class Context:
    def __init__(self, spark: SparkSession, data_dir: str, start: str | None = None,
                 seed: int = DEFAULT_SEED, stamp: list | None = None, pipeline: str = extract.TARGET_PIPELINE):
        self.spark = spark
        self.stamp = stamp or input_stamp(spark, data_dir)
        self.data_dir = data_dir
        self.start = start or extract.DEFAULT_START
        self.seed = seed
        self.src = Sources(spark, data_dir)
        self.pipeline = pipeline
        self.ws = Workspace(spark, data_dir, self.stamp, start=self.start, seed=seed, pipeline=pipeline)

    # phase 1 ----------------------------------------------------------------
    def deal_facts(self) -> DataFrame:
        if self.pipeline != extract.TARGET_PIPELINE:  # all pipelines share one table
            return context(self.spark, self.data_dir, self.start, self.seed).deal_facts()
        s = self.src

        def build() -> DataFrame:
            check_source_contracts(self.spark, self.data_dir, CONTRACT_TABLES)
            return extract.deal_facts(
                s.crm_deals, s.deal_categories, s.deal_stages, s.deal_fields, s.field_enums,
                s.companies, s.task_links, s.time_entries, start=self.start,
            )

        return self.ws.materialize("deal_facts", build).select(*extract.DEAL_FACT_COLUMNS)

    def linked_entries(self) -> DataFrame:
        s = self.src
        return self.ws.materialize(
            "linked_time_entries", lambda: extract.linked_entries(s.time_entries, s.task_links, self.start)
        )

    def current_deals(self) -> DataFrame:
        return extract.current_deals(self.src.crm_deals)

    # phase 3 ----------------------------------------------------------------
    def feature_table(self) -> DataFrame:
        def build():
            ft = features.feature_table(self.deal_facts(), self.pipeline)
            features.assert_no_forbidden(ft)
            return ft
        return self.ws.materialize("feature_table", build).select(*features.FEATURE_COLUMNS)

    def train(self) -> DataFrame:
        return self.feature_table().filter(features.is_train())

    def test(self) -> DataFrame:
        return self.feature_table().filter(~features.is_train())

    # phase 4 ----------------------------------------------------------------
    def folds(self) -> DataFrame:
        """Training deals with their customer fold (deal_id, company_id, fold)."""
        return self.ws.materialize(
            "customer_folds",
            lambda: assign_folds(self.train().select("deal_id", "company_id"), "company_id", 4),
        ).select("deal_id", "company_id", "fold")

    def train_with_folds(self) -> DataFrame:
        return self.train().join(self.folds().select("deal_id", "fold"), "deal_id")

    # phase 5 ----------------------------------------------------------------
    MODEL_OUTPUTS = ("pred_linear", "pred_boosted", "pred_control", "pred_quantile",
                     "pred_oof_0", "pred_oof_1", "pred_oof_2", "pred_oof_3")

    OOF_OUTPUTS = MODEL_OUTPUTS[4:]
    LINEAR_OOF_OUTPUTS = tuple(f"pred_linear_oof_{k}" for k in range(4))

    def _fit_quantiles(self) -> None:
        fitted = models.fit_duration_quantiles(self.train(), models.QUANTILE_COLUMNS, self.seed)
        for column, model in fitted.items():
            model.write().overwrite().save(self.ws.path(f"models/{column}"))
        minutes = self.test().select("deal_id", "minutes_total")
        self.ws.write("pred_quantile", models.predict_duration_quantiles(fitted, self.test()).join(minutes, "deal_id"))

    def _fit_outputs(self, names: list[str]) -> None:
        """Fit the models of these outputs together, and write what they predict."""
        def rows(name: str) -> tuple[models.ModelSpec, DataFrame, DataFrame]:
            if "oof_" in name:
                k, train = int(name.rsplit("_", 1)[1]), self.train_with_folds()
                spec = models.LINEAR if name in self.LINEAR_OOF_OUTPUTS else models.BOOSTED
                return spec, train.filter(F.col("fold") != k), train.filter(F.col("fold") == k)
            spec = {"pred_linear": models.LINEAR, "pred_boosted": models.BOOSTED, "pred_control": models.CONTROL}[name]
            return spec, self.train(), self.test()

        given = [rows(name) for name in names]
        fitted = models.fit_all([(models.with_seed(spec, self.seed), train) for spec, train, _ in given])
        for name, model, (spec, _, others) in zip(names, fitted, given, strict=True):
            if "oof_" not in name:
                model.write().overwrite().save(self.ws.path(f"models/{spec.name}"))
            keep = ["deal_id", *(["fold"] if "oof_" in name else []), "minutes_total"]
            self.ws.write(name, models.predict_minutes(model, others, keep))

    def ensure_models(self, names: tuple[str, ...] | None = None, parallelism: int = 8) -> None:
        """Fit every missing model output.  Boosted models grow together; the other fits run beside them."""
        todo = [n for n in (names or self.MODEL_OUTPUTS) if not self.ws.done(n)]
        if not todo:
            return
        self.feature_table()
        self.folds()
        boosted = [n for n in todo if n in ("pred_boosted", "pred_control", *self.OOF_OUTPUTS)]
        with ThreadPoolExecutor(max_workers=min(parallelism, len(todo))) as pool:
            fits = [pool.submit(self._fit_outputs, boosted)] if boosted else []
            fits += [pool.submit(self._fit_quantiles) if n == "pred_quantile" else pool.submit(self._fit_outputs, [n])
                     for n in todo if n not in boosted]
            for f in fits:
                f.result()

    def model_output(self, name: str) -> DataFrame:
        self.ensure_models((name,))
        return self.ws.read(name)

    def oof(self, linear: bool = False) -> DataFrame:
        """Out-of-fold predictions of the boosted or of the linear model."""
        names = self.LINEAR_OOF_OUTPUTS if linear else self.OOF_OUTPUTS
        self.ensure_models(names)
        parts = [self.ws.read(name) for name in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def predictions(self) -> DataFrame:
        from dealclock.plans.model_jobs import PREDICTION_COLUMNS, build_predictions_table
        return self.ws.materialize("predictions", lambda: require_deliverable(
            "predictions_table", build_predictions_table(self))).select(*PREDICTION_COLUMNS)

    def load_model(self, name: str):
        from pyspark.ml import PipelineModel
        self.ensure_models(("pred_quantile" if name in models.QUANTILE_COLUMNS else f"pred_{name}",))
        return PipelineModel.load(self.ws.path(f"models/{name}"))


_CONTEXTS: dict[tuple, Context] = {}


def context(spark: SparkSession, data_dir: str, start: str | None = None,
            seed: int = DEFAULT_SEED, pipeline: str = extract.TARGET_PIPELINE) -> Context:
    """The context of these inputs and deals of `pipeline`; a new one, with fresh tables, once an input file has changed."""
    stamp = input_stamp(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir, start or extract.DEFAULT_START, seed, pipeline)
    ctx = _CONTEXTS.get(key)
    if ctx is None or ctx.stamp != stamp:
        ctx = _CONTEXTS[key] = Context(spark, data_dir, start, seed, stamp, pipeline)
    return ctx
