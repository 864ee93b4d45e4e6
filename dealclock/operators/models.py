"""Spark ML duration models on the log target.

Every model is a `PipelineModel`, so it can be saved, reloaded and reapplied
to new rows as one object:

    SQLTransformer (fold rare categories, add missing flags)
    -> StringIndexer(handleInvalid='keep')  [unseen -> own index]
    -> (linear) OneHotEncoder(dropLast) : unseen categories become all zeros
    -> Imputer(strategy='median')      : numeric nulls take the train median
    -> VectorAssembler -> estimator

Rare-category folding is fitted on the training rows only: the kept category
list (bounded by rows / threshold) is written into the SQL transformer.
Trees read categorical features from the indexer metadata, with maxBins
above the largest cardinality.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.operators.boosting import Boosting, fit_boosted
from dealclock.operators.features import OTHER_GROUP, PLANNING_FEATURES
from dealclock.operators.quantile_boosting import fit_quantiles, predict_quantiles

CATEGORICAL = {"process", "fiscal_quarter", "creation_month", "owner_group"}


@dataclass(frozen=True)
class ModelSpec:
    """A declared model configuration."""

    name: str
    kind: str  # 'linear' | 'boosted'
    features: tuple[str, ...] = tuple(PLANNING_FEATURES)
    rare_min: dict = field(default_factory=dict)  # categorical column -> minimum train rows
    params: dict = field(default_factory=dict)
    missing_flags: bool = True
    label: str = "y_log"


# one column per category adds up to the intercept; a small ridge term makes the solution unique
LINEAR = ModelSpec("linear", "linear", rare_min={"process": 30, "fiscal_quarter": 30, "creation_month": 30},
                   params=dict(regParam=1e-3), missing_flags=False)
BOOSTED = ModelSpec("boosted", "boosted", rare_min={"process": 100}, params=dict(
    maxIter=300, stepSize=0.06, maxDepth=5, minInstancesPerNode=20, seed=42))
CONTROL = ModelSpec("control", "boosted", features=tuple(PLANNING_FEATURES) + ("owner_group", "n_employees"),
                    params=dict(seed=42))
QUANTILE = ModelSpec("quantile", "boosted", rare_min={"process": 100})
QUANTILE_COLUMNS = {"q10_min": 0.1, "q50_min": 0.5, "q90_min": 0.9}


def with_seed(spec: ModelSpec, seed: int) -> ModelSpec:
    """The same model with another seed; a linear fit has none."""
    return spec if spec.kind == "linear" else replace(spec, params={**spec.params, "seed": seed})


def _quote(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _kept_categories(train: DataFrame, col: str, min_rows: int) -> list[str]:
    """Categories with at least `min_rows` training rows (a list bounded by rows / min_rows)."""
    rows = (train.groupBy(col).count().filter((F.col("count") >= min_rows) & F.col(col).isNotNull())
            .select(col).collect())
    return sorted(r[0] for r in rows)


def build_pipeline(spec: ModelSpec, train: DataFrame) -> Pipeline:
    cats = [c for c in spec.features if c in CATEGORICAL]
    filled = train.agg(*(F.count(c).alias(c) for c in spec.features)).first()
    nums = [c for c in spec.features if c not in CATEGORICAL and filled[c]]  # a column without a value has no median
    select = ["*"]
    for c in cats:
        expr = f"CAST({c} AS STRING)"
        if c in spec.rare_min:
            kept = _kept_categories(train, c, spec.rare_min[c])
            in_list = ", ".join(_quote(v) for v in kept) if kept else "NULL"
            other = f"'{OTHER_GROUP}'"
            if spec.kind == "linear":  # a category that training never saw adds nothing to the prediction
                seen = ", ".join(_quote(v) for v in _kept_categories(train, c, 1)) or "NULL"
                other = f"CASE WHEN {c} IN ({seen}) THEN '{OTHER_GROUP}' END"
            expr = f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} IN ({in_list}) THEN {c} ELSE {other} END"
        select.append(f"{expr} AS {c}__c")
    for c in nums:
        select.append(f"CAST({c} AS DOUBLE) AS {c}__n")
        if spec.missing_flags:
            select.append(f"CAST({c} IS NULL AS DOUBLE) AS {c}__miss")
    stages = [SQLTransformer(statement=f"SELECT {', '.join(select)} FROM __THIS__")]
    idx = [f"{c}__i" for c in cats]
    if cats:
        stages.append(StringIndexer(inputCols=[f"{c}__c" for c in cats], outputCols=idx,
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
    vec_inputs = []
    if spec.kind == "linear" and cats:
        stages.append(OneHotEncoder(inputCols=idx, outputCols=[f"{c}__oh" for c in cats], dropLast=True,
                                    handleInvalid="keep"))
        vec_inputs += [f"{c}__oh" for c in cats]
    else:
        vec_inputs += idx
    if nums:
        stages.append(Imputer(inputCols=[f"{c}__n" for c in nums], outputCols=[f"{c}__imp" for c in nums],
                              strategy="median"))
        vec_inputs += [f"{c}__imp" for c in nums]
        if spec.missing_flags:
            vec_inputs += [f"{c}__miss" for c in nums]
    stages.append(VectorAssembler(inputCols=vec_inputs, outputCol="features", handleInvalid="keep"))
    if spec.kind == "linear":
        est = LinearRegression(labelCol=spec.label, featuresCol="features", **spec.params)
    else:
        max_card = 2
        for c in cats:
            max_card = max(max_card, train.select(c).distinct().count() + 2)
        bins = max(32, max_card)
        est = GBTRegressor(labelCol=spec.label, featuresCol="features", maxBins=bins, **spec.params)
    stages.append(est)
    return Pipeline(stages=stages)


def fit(spec: ModelSpec, train: DataFrame) -> PipelineModel:
    return fit_all([(spec, train)])[0]


def fit_all(wanted: list[tuple[ModelSpec, DataFrame]]) -> list[PipelineModel]:
    """A model of each specification and its training rows; boosted ones grow their trees in the same Spark jobs."""
    def prepare(given: tuple[ModelSpec, DataFrame]) -> tuple[PipelineModel, Boosting | None]:
        spec, train = given
        pipeline = build_pipeline(spec, train)
        if spec.kind == "linear":
            return pipeline.fit(train), None
        *stages, estimator = pipeline.getStages()
        prepared = Pipeline(stages=stages).fit(train)
        # an indexer keeps one more value for categories that training never saw
        sizes = tuple(len(labels) + 1 for s in prepared.stages if isinstance(s, StringIndexerModel) for labels in s.labelsArray)
        return prepared, Boosting(prepared.transform(train), spec.label, sizes, maxBins=estimator.getMaxBins(), **spec.params)

    with ThreadPoolExecutor(max_workers=min(8, len(wanted))) as pool:
        prepared = list(pool.map(prepare, wanted))
    boosted = [boosting for _, boosting in prepared if boosting]
    trees = iter(fit_boosted(boosted) if boosted else [])
    return [PipelineModel([*model.stages, next(trees)]) if boosting else model for model, boosting in prepared]


def predict_minutes(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """keep columns + prediction (log scale) + prediction_min = e^prediction - 1."""
    out = model.transform(rows)
    return out.select(*keep, F.col("prediction").alias("prediction_log"),
                      F.expm1("prediction").alias("prediction_min"))


def fit_duration_quantiles(train: DataFrame, columns: dict[str, float], seed: int = 42, **params) -> dict[str, PipelineModel]:
    """Boosted models of quantiles of log minutes, from the planning features: one for each named column."""
    *prepare, estimator = build_pipeline(with_seed(QUANTILE, seed), train).getStages()
    fitted = fit_quantiles(Pipeline(stages=prepare).fit(train), train, list(columns.values()), QUANTILE.label,
                           estimator.getMaxBins(), seed=seed, **params)
    return {name: fitted[q] for name, q in columns.items()}


def predict_duration_quantiles(fitted: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """`deal_id` and the minutes of each quantile, in ascending order."""
    return predict_quantiles(fitted, rows, "deal_id").select("deal_id", *(F.expm1(name).alias(name) for name in fitted))
