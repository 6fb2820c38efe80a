"""Start-up of the serving layer: load every saved model, train the missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import customer_models, product_model, revenue_model
from tillcast.models.store import ModelStore
from tillcast.session import cut_lineage


def load_or_train_all(spark: SparkSession, folder: str) -> DataFrame:
    """One row per model: its name, whether it was 'loaded' or 'trained', and where it lives."""
    rows = []
    revenue_store = ModelStore(spark, revenue_model.MODEL_NAME)
    if revenue_store.has_model():
        revenue_store.load_model()
        rows.append(("revenue", "loaded", revenue_store.root))
    else:
        features, _ = revenue_model._frames(spark, folder)
        revenue_model.train_revenue_model(features, revenue_store).collect()
        rows.append(("revenue", "trained", revenue_store.root))

    product_store = ModelStore(spark, product_model.MODEL_NAME)
    if product_store.has_model():
        product_store.load_model()
        rows.append(("product", "loaded", product_store.root))
    else:
        product_model.train_product_model(product_model._features(spark, folder), product_store).collect()
        rows.append(("product", "trained", product_store.root))

    repeat_store = ModelStore(spark, customer_models.REPEAT_MODEL)
    if customer_models.is_trained(repeat_store):
        if repeat_store.load_json("params").get("usable"):
            repeat_store.load_model()
        rows.append(("repeat_purchase", "loaded", repeat_store.root))
    else:
        features = cut_lineage(customer_models._features(spark, folder), spark)
        customer_models.train_repeat_model(features, repeat_store).collect()
        rows.append(("repeat_purchase", "trained", repeat_store.root))
    return spark.createDataFrame(rows, "model string, status string, path string")


def model_load_or_train_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_or_train_all(spark, folder)
