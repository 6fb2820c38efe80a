"""Gradient-boosted regressors, their parameter grids and walk-forward tuning.

Candidates x folds are independent fits; they are submitted from a driver
thread pool so several Spark jobs run at once, each fit itself distributed.
The tuning input is materialised once beforehand, so no fit recomputes the
cleaning and feature plans.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.metrics import regression_metrics
from tillcast.session import cut_lineage

# Full revenue grid: trees, learning rate, depth, row sampling, feature sampling (1,125 sets).
REVENUE_FULL_GRID = {
    "n_estimators": [100, 300, 500],
    "learning_rate": [0.01, 0.05, 0.1],
    "max_depth": [2, 3, 4, 5, 6],
    "subsample": [0.6, 0.7, 0.8, 0.9, 1.0],
    "colsample_bytree": [0.6, 0.7, 0.8, 0.9, 1.0],
}
# Full product grid: the same five parameters (576 sets).
PRODUCT_FULL_GRID = {
    "n_estimators": [100, 200, 300],
    "learning_rate": [0.01, 0.05, 0.1],
    "max_depth": [3, 4, 5, 6],
    "subsample": [0.7, 0.8, 0.9, 1.0],
    "colsample_bytree": [0.7, 0.8, 0.9, 1.0],
}
# Default parameters of the two regressors.
REVENUE_DEFAULT = {"n_estimators": 300, "learning_rate": 0.03, "max_depth": 4,
                   "subsample": 0.8, "colsample_bytree": 0.8}
PRODUCT_DEFAULT = {"n_estimators": 200, "learning_rate": 0.05, "max_depth": 5,
                   "subsample": 1.0, "colsample_bytree": 1.0}

_PARAMETERS = ("n_estimators", "learning_rate", "max_depth", "subsample", "colsample_bytree")
# Compact designs for routine retraining: each parameter takes two values, each in half of the candidates.
REVENUE_COMPACT_GRID = [dict(zip(_PARAMETERS, values)) for values in (
    (15, 0.05, 3, 0.8, 1.0), (15, 0.1, 4, 1.0, 0.8), (30, 0.05, 4, 0.8, 0.8), (30, 0.1, 3, 1.0, 1.0))]
PRODUCT_COMPACT_GRID = [dict(zip(_PARAMETERS, values)) for values in (
    (10, 0.05, 3, 0.8, 1.0), (10, 0.1, 4, 1.0, 0.8), (20, 0.05, 4, 0.8, 0.8), (20, 0.1, 3, 1.0, 1.0))]
SEED = 42


def expand_grid(grid: dict[str, list] | list[dict]) -> list[dict]:
    """All combinations of a grid's values; a list of candidates stays as it is."""
    if isinstance(grid, list):
        return grid
    keys = sorted(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def params_text(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


def _feature_subset(fraction: float) -> str:
    return "all" if fraction >= 1.0 else str(fraction)


def gbt(params: dict, label: str) -> GBTRegressor:
    return GBTRegressor(
        labelCol=label, featuresCol="features", predictionCol="prediction",
        maxIter=int(params["n_estimators"]), stepSize=float(params["learning_rate"]),
        maxDepth=int(params["max_depth"]), subsamplingRate=float(params["subsample"]),
        featureSubsetStrategy=_feature_subset(float(params["colsample_bytree"])), seed=SEED)


def regression_pipeline(params: dict, numeric: Sequence[str], label: str,
                        categorical: Sequence[str] = ()) -> Pipeline:
    """Assemble numeric inputs (plus one-hot categories) and fit a GBT regressor."""
    stages = []
    inputs = list(numeric)
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", dropLast=False,
                                    handleInvalid="keep"))
        inputs.append(f"{c}__vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    stages.append(gbt(params, label))
    return Pipeline(stages=stages)


def fit(train: DataFrame, params: dict, numeric, label: str, categorical=()) -> PipelineModel:
    return regression_pipeline(params, numeric, label, categorical).fit(train)


def score(model: PipelineModel, test: DataFrame, label: str) -> dict:
    """Regression measures of a fitted model on ``test`` (one small row to the driver)."""
    rows = regression_metrics(model.transform(test), label, "prediction").collect()
    return rows[0].asDict() if rows else {"mae": None, "rmse": None, "r2": None, "mape": None}


def grid_search(folds: DataFrame, data: DataFrame, key: Sequence[str], grid: dict | list[dict], numeric,
                label: str, metric: str, categorical=(), parallelism: int | None = None) -> DataFrame:
    """Mean fold ``metric`` per candidate; rank 1 = lowest, ties by params text.

    ``folds`` has (fold, *key, role); ``data`` the rows with the inputs and label.
    """
    spark = data.sparkSession
    # every fit reads the same fold-tagged rows: materialise them once
    tagged = cut_lineage(data.join(folds, list(key)), spark)
    fold_ids = sorted(r[0] for r in tagged.select("fold").distinct().collect())
    candidates = expand_grid(grid)

    def run(task):
        params, fold = task
        part = tagged.filter(F.col("fold") == fold)
        model = fit(part.filter(F.col("role") == "train"), params, numeric, label, categorical)
        return params_text(params), score(model, part.filter(F.col("role") == "test"), label)[metric]

    tasks = [(p, f) for p in candidates for f in fold_ids]
    workers = parallelism or max(1, min(len(tasks), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        results = list(pool.map(run, tasks))
    scores: dict[str, list[float]] = {}
    for text, value in results:
        scores.setdefault(text, []).append(value if value is not None else float("nan"))
    rows = [(text, sum(v) / len(v)) for text, v in scores.items()]
    out = spark.createDataFrame(rows, f"params string, mean_{metric} double")
    rank = F.rank().over(Window.orderBy(F.col(f"mean_{metric}").asc_nulls_last(), "params"))
    return out.withColumn("rank", rank.cast("int"))


def best_params(results: DataFrame) -> dict:
    row = results.orderBy("rank", "params").first()
    return json.loads(row["params"])
