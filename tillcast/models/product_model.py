"""Product demand regressor: training on the positional holdout, walk-forward
tuning by MAE, per-product next-period demand, multi-step and category demand."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.store import ModelStore
from tillcast.models.tuning import (PRODUCT_COMPACT_GRID, PRODUCT_FULL_GRID, best_params, fit,
                                    grid_search, params_text, score)
from tillcast.operators.ranking import positions_in_order
from tillcast.plans.base import SalesData
from tillcast.plans.products import (FEATURE_COLUMNS, NON_INPUT_COLUMNS, category_demand,
                                     decay_steps, features_from_data, latest_rows,
                                     product_holdout)
from tillcast.session import cut_lineage

MODEL_NAME = "product"
LABEL = "units_sold"
CATEGORICAL = ("product_category",)
NUMERIC = tuple(c for c in FEATURE_COLUMNS if c not in NON_INPUT_COLUMNS and c not in CATEGORICAL)
GRIDS = {"compact": PRODUCT_COMPACT_GRID, "full": PRODUCT_FULL_GRID}


def _inputs(df: DataFrame) -> DataFrame:
    return df.select("product_name", "month", "product_id", LABEL, *CATEGORICAL,
                     *[F.col(c).cast("double") for c in NUMERIC if c != "product_id"],
                     F.col("product_id").cast("double").alias("_product_id_input"))


_NUMERIC_INPUTS = tuple("_product_id_input" if c == "product_id" else c for c in NUMERIC)


def _split(features: DataFrame):
    spark = features.sparkSession
    data = cut_lineage(_inputs(features), spark)
    tagged = data.join(product_holdout(data), ["product_name", "month"])
    return (data, tagged.filter(F.col("split") == "train").drop("split"),
            tagged.filter(F.col("split") == "test").drop("split"))


def product_folds(train: DataFrame, max_splits: int = 5) -> DataFrame:
    """Walk-forward folds over the training rows in product-then-month order,
    with min(max_splits, max(2, n - 1)) folds for n rows."""
    n = train.count()
    splits = min(max_splits, max(2, n - 1))
    t = n // (splits + 1)
    if t == 0:
        raise ValueError(f"{n} product rows are too few for walk-forward folds")
    pos = positions_in_order(train.select("product_name", "month"), "product_name", "month")
    folds = train.sparkSession.range(splits).select(F.col("id").cast("int").alias("fold"))
    start = F.lit(n) - (F.lit(splits) - F.col("fold")) * F.lit(t)
    role = F.when(F.col("_pos") < start, "train").when(F.col("_pos") < start + F.lit(t), "test")
    return (pos.crossJoin(F.broadcast(folds)).withColumn("role", role)
            .filter(F.col("role").isNotNull()).select("fold", "product_name", "month", "role"))


def _tune(train: DataFrame, grid, parallelism: int) -> DataFrame:
    chosen = GRIDS[grid] if isinstance(grid, str) else grid
    return grid_search(product_folds(train), train, ["product_name", "month"], chosen,
                       _NUMERIC_INPUTS, LABEL, "mae", categorical=CATEGORICAL,
                       parallelism=parallelism)


def product_grid_search(features: DataFrame, grid="compact", parallelism: int | None = None) -> DataFrame:
    _, train, _ = _split(features)
    return _tune(train, grid, parallelism)


def train_product_model(features: DataFrame, store: ModelStore, grid="compact",
                        parallelism: int | None = None) -> DataFrame:
    """Guard, positional holdout, tuning by MAE, test scoring, refit on all rows, save
    model, parameters and the input feature list."""
    spark = features.sparkSession
    data, train, test = _split(features)
    params = best_params(_tune(train, grid, parallelism))
    metrics = score(fit(train, params, _NUMERIC_INPUTS, LABEL, CATEGORICAL), test, LABEL)
    store.save_model(fit(data, params, _NUMERIC_INPUTS, LABEL, CATEGORICAL))
    store.save_json("params", params)
    store.save_json("features", [*NUMERIC, *CATEGORICAL])
    return spark.createDataFrame(
        [(train.count(), test.count(), metrics["mae"], metrics["rmse"], metrics["r2"],
          metrics["mape"], params_text(params))],
        "n_train bigint, n_test bigint, mae double, rmse double, r2 double, mape double, "
        "best_params string")


def load_or_train(features: DataFrame, store: ModelStore) -> PipelineModel:
    if not store.has_model():
        train_product_model(features, store).collect()
    return store.load_model()


def align_features(rows: DataFrame, saved: list[str]) -> DataFrame:
    """Inputs in the saved order: absent columns become 0, extra columns are ignored."""
    cols = []
    for c in saved:
        if c == "product_id":
            continue
        if c in CATEGORICAL:
            cols.append(F.col(c) if c in rows.columns else F.lit("0").alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c) if c in rows.columns else F.lit(0.0).alias(c))
    return rows.select("product_name", "product_id", "month", *cols)


def predict_demand(features: DataFrame, model: PipelineModel, saved: list[str],
                   product_name: str | None = None) -> DataFrame:
    """Next-period demand per product from its latest feature row, floored at 0."""
    rows = features
    if product_name is not None:
        rows = rows.filter(F.col("product_name") == F.lit(product_name))
        if rows.isEmpty():
            raise ValueError(f"no product feature rows for product {product_name!r}")
    latest = align_features(latest_rows(rows), saved)
    latest = latest.withColumn("_product_id_input", F.col("product_id").cast("double"))
    return model.transform(latest).select(
        "product_name", "product_id",
        F.greatest(F.col("prediction").cast("double"), F.lit(0.0)).alias("predicted_demand"))


def demand_backtest(features: DataFrame, test_months: int = 3, params: dict = PRODUCT_COMPACT_GRID[-1]) -> DataFrame:
    """Error of the rule-based and the model forecast per category over the latest months.

    The model is trained on the months before them alone. An error is the sum
    of absolute misses in units over the sum of absolute units sold, null where
    nothing was sold.
    """
    data = cut_lineage(_inputs(features), features.sparkSession)
    latest = data.select("month").distinct().orderBy(F.desc("month")).limit(test_months)
    first_tested = latest.agg(F.min("month")).first()[0]
    train = data.filter(F.col("month") < F.lit(first_tested))
    if train.isEmpty():
        raise ValueError(f"no product rows before the {test_months} months to test on")
    model = fit(train, params, _NUMERIC_INPUTS, LABEL, CATEGORICAL)
    tested = model.transform(data.filter(F.col("month") >= F.lit(first_tested)))

    def error(forecast: str):
        missed = F.abs(F.greatest(F.col(forecast), F.lit(0.0)) - F.col(LABEL))
        return F.try_divide(F.sum(missed), F.sum(F.abs(LABEL)))

    return tested.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(LABEL).cast("double").alias("units_sold"),
        error("rolling_mean_3").alias("rule_error"), error("prediction").alias("model_error"))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return features_from_data(SalesData.from_exports(spark, folder))


def saved_model_demand(features: DataFrame, product_name: str | None = None) -> DataFrame:
    """Demand by the saved model; where there is none, one is trained on ``features`` and saved."""
    store = ModelStore(features.sparkSession, MODEL_NAME)
    model = load_or_train(features, store)
    return predict_demand(features, model, store.load_json("features") or [*NUMERIC, *CATEGORICAL], product_name)


def demand_by_category(features: DataFrame, demand: DataFrame) -> DataFrame:
    """Demand of all products of each category, by the category of a product's latest month."""
    categories = latest_rows(features).select("product_name", F.col("product_category").alias("category_name"))
    return category_demand(demand.join(categories, "product_name"))


# ---------------------------------------------------------------- query entry points

def product_train_job(spark: SparkSession, folder: str) -> DataFrame:
    return train_product_model(_features(spark, folder), ModelStore(spark, MODEL_NAME))


def product_grid_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_grid_search(_features(spark, folder))


def demand_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return demand_backtest(_features(spark, folder))


def product_demand_job(spark: SparkSession, folder: str, product_name: str | None = None) -> DataFrame:
    return saved_model_demand(cut_lineage(_features(spark, folder), spark), product_name)


def product_forecast_job(spark: SparkSession, folder: str, product_name: str | None = None) -> DataFrame:
    return decay_steps(product_demand_job(spark, folder, product_name))


def category_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    features = cut_lineage(_features(spark, folder), spark)
    return demand_by_category(features, saved_model_demand(features))
