"""Chance of each customer ordering again within three months, learned from what customers did next.

An example is a customer at the end of a month. Whether it ordered in the three
months after is its label, unknown while these aren't over. The chances are
calibrated: of customers given 30 %, about 30 % come back.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.models.spend_forecast import month_number, monthly_purchases
from tillcast.models.store import ModelStore
from tillcast.operators.metrics import classification_metrics
from tillcast.plans.base import exported_orders
from tillcast.session import cut_lineage

MODEL_NAME = "repeat_within_three_months"
HORIZON = 3
_SPANS = (3, 6, 12)
INPUTS = ("silence", "seniority", "lifetime", "pace", "overdue", *[f"orders_{n}" for n in _SPANS], "season_sin", "season_cos")
#: Chances are calibrated in steps of this size, so the fit's input doesn't grow with the customers.
_STEP = 0.001


def customer_months(purchases: DataFrame, latest: int) -> DataFrame:
    """Every customer and month from its first order's to ``latest``, with inputs known by then and the label ``returns``.

    ``purchases`` has (customer, month, orders); months are numbers.
    """
    path = Window.partitionBy("customer").orderBy("month")
    until = F.coalesce(F.lead("month").over(path) - 1, F.lit(latest))
    filled = (purchases.select("customer", "orders", F.sequence("month", until).alias("months"))
              .select("customer", "orders", F.posexplode("months").alias("months_silent", "month"))
              .withColumn("orders", F.when(F.col("months_silent") == 0, F.col("orders")).otherwise(0)))

    def total(first: int, last: int, value="orders"):
        return F.coalesce(F.sum(value).over(path.rangeBetween(first, last)), F.lit(0))

    bought = F.sum((F.col("orders") > 0).cast("int")).over(path)
    tenure = F.col("month") - F.min("month").over(path)
    turn = F.lit(2 * 3.141592653589793 / 12) * (F.col("month") % 12)
    rows = filled.select("*", tenure.alias("tenure"), bought.alias("bought"), F.sum("orders").over(path).alias("total"),
                         *[F.log1p(total(1 - n, 0)).alias(f"orders_{n}") for n in _SPANS], total(1, HORIZON).alias("next_orders"))
    gap = (F.col("tenure") + 1) / F.col("bought")
    return rows.select(
        "customer", "month", "months_silent", F.log1p("months_silent").alias("silence"), F.log1p("tenure").alias("seniority"),
        F.log1p("total").alias("lifetime"), F.log(gap).alias("pace"), F.log((F.col("months_silent") + 1) / gap).alias("overdue"),
        *[f"orders_{n}" for n in _SPANS], F.sin(turn).alias("season_sin"), F.cos(turn).alias("season_cos"),
        F.when(F.col("month") <= latest - HORIZON, (F.col("next_orders") > 0).cast("double")).alias("returns"))


def fit_repeat_model(examples: DataFrame) -> PipelineModel:
    """A logistic regression whose chances are then mapped to the shares seen at them, never falling as they rise."""
    if examples.isEmpty():
        raise ValueError(f"no month lies {HORIZON} months before the latest order; there is nothing to learn from")
    base = Pipeline(stages=[
        VectorAssembler(inputCols=list(INPUTS), outputCol="features"),
        LogisticRegression(labelCol="returns", regParam=0.0001, predictionCol="will_return", probabilityCol="chance", rawPredictionCol="odds"),
    ]).fit(examples)
    chance = F.round(vector_to_array("chance")[1] / _STEP) * _STEP
    seen = (base.transform(examples).groupBy(chance.alias("p")).agg(F.avg("returns").alias("returns"), F.count("*").cast("double").alias("n"))
            .withColumn("chance", array_to_vector(F.array(1 - F.col("p"), F.col("p")))))
    calibrated = IsotonicRegression(featuresCol="chance", featureIndex=1, labelCol="returns", weightCol="n", predictionCol="repeat_probability")
    return PipelineModel(stages=[*base.stages, calibrated.fit(seen)])


def held_out_quality(examples: DataFrame, latest: int) -> dict:
    """ROC AUC and calibration error over the three latest months with known labels, by a model of labels from before them.

    The calibration error is the distance between mean chance and share of
    returning customers per tenth of the chance, weighted by examples. Both are null where the history is too short.
    """
    first = latest - 2 * HORIZON + 1
    train = examples.where((F.col("month") + HORIZON < first))
    if train.isEmpty():
        return {"roc_auc": None, "calibration_error": None}
    tested = cut_lineage(fit_repeat_model(train).transform(examples.where(F.col("month").between(first, latest - HORIZON)))
                         .select(F.col("returns").cast("int").alias("returns"), "repeat_probability"), examples.sparkSession)
    bands = tested.groupBy(F.least(F.floor(F.col("repeat_probability") * 10), F.lit(9))).agg(
        F.count("*").alias("n"), F.abs(F.avg("repeat_probability") - F.avg("returns")).alias("off"))
    error = bands.agg(F.sum(F.col("n") * F.col("off")) / F.sum("n")).first()[0]
    return {"roc_auc": classification_metrics(tested, "returns", "repeat_probability").first()["roc_auc"], "calibration_error": error}


def repeat_purchase_forecast(purchases: DataFrame, latest: int, store: ModelStore) -> DataFrame:
    """Train on all months with known labels, save the model and its held-out quality, and score every customer."""
    examples = cut_lineage(customer_months(purchases, latest), purchases.sparkSession)
    known = examples.where("returns is not null")
    model = fit_repeat_model(known)
    store.save_model(model)
    store.save_json("quality", held_out_quality(known, latest))
    return model.transform(examples.where(F.col("month") == latest)).select("customer", "months_silent", "repeat_probability")


def repeat_purchase_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = cut_lineage(exported_orders(spark, folder).select("customer", "order_date", "total").where("customer is not null"), spark)
    latest = orders.agg(F.max(month_number("order_date"))).first()[0]
    return repeat_purchase_forecast(monthly_purchases(orders), latest, ModelStore(spark, MODEL_NAME))
