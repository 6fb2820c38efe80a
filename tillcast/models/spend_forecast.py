"""Customers ranked by what they are likely to spend over the next three months.

Two models answer two questions: will a customer buy, and for how much if so.
They learn from earlier dates: measures known at the end of a month, and what
the customer then did in the three months after.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.store import ModelStore
from tillcast.operators.ranking import with_rank
from tillcast.plans.base import exported_orders
from tillcast.session import cut_lineage

MODEL_NAME = "customer_spend"
HORIZON = 3
#: Months before the latest one at whose ends the models look back: one to four horizons, and a year earlier each.
LOOKBACKS = (3, 6, 9, 12, 15, 18, 21, 24)
_SPANS = (3, 6, 12)
INPUTS = ("silent", "tenure", "orders", "value", *[f"{what}_{n}" for n in _SPANS for what in ("orders", "revenue")])


def month_number(day) -> F.Column:
    """Months since the year 0, so that differences are whole months."""
    return F.year(day) * 12 + F.month(day)


def monthly_purchases(orders: DataFrame) -> DataFrame:
    """(customer, month, orders, revenue) of customers that aren't null."""
    return (orders.where("customer is not null").groupBy("customer", month_number("order_date").alias("month"))
            .agg(F.count("*").alias("orders"), F.sum("total").alias("revenue")))


def measures_at(purchases: DataFrame, dates: list[int]) -> DataFrame:
    """One row per customer and date (a month's number) that it had bought by, from purchases up to then alone.

    The columns of the three months after are ``next_orders`` and ``next_revenue``.
    """
    at = purchases.withColumn("date", F.explode(F.array(*map(F.lit, dates)))).withColumn("age", F.col("date") - F.col("month"))
    known = F.col("age") >= 0
    ahead = F.col("age").between(-HORIZON, -1)

    def within(span: int, column: str):
        return F.coalesce(F.sum(F.when(F.col("age").between(0, span - 1), F.col(column))), F.lit(0)).cast("double")

    sums = (at.where(F.col("age") >= -HORIZON).groupBy("customer", "date").agg(
        F.min(F.when(known, F.col("age"))).alias("silent"), F.max(F.when(known, F.col("age"))).alias("tenure"),
        F.sum(F.when(known, F.col("orders"))).alias("orders"), F.sum(F.when(known, F.col("revenue"))).alias("revenue"),
        *[within(n, column).alias(f"{column}_{n}") for n in _SPANS for column in ("orders", "revenue")],
        F.coalesce(F.sum(F.when(ahead, F.col("orders"))), F.lit(0)).alias("next_orders"),
        F.coalesce(F.sum(F.when(ahead, F.col("revenue"))), F.lit(0.0)).alias("next_revenue"))
        .where("silent is not null"))
    # Amounts and counts spread over orders of magnitude; credit notes can make a sum negative.
    logged = {name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in INPUTS if name != "value"}
    return sums.withColumn("revenue_last_12m", F.col("revenue_12")).withColumn(
        "value", F.log1p(F.greatest(F.col("revenue") / F.col("orders"), F.lit(0.0)))).withColumns(logged)


def train_spend_model(purchases: DataFrame, latest: int) -> PipelineModel:
    """Fit both models on the customers of earlier dates; ``latest`` is the number of the last month with orders."""
    examples = cut_lineage(measures_at(purchases, [latest - back for back in LOOKBACKS]), purchases.sparkSession)
    examples = examples.withColumn("buys", (F.col("next_orders") > 0).cast("double")).withColumn(
        "amount", F.greatest("next_revenue", F.lit(0.0)))
    if examples.where("amount > 0").isEmpty():
        raise ValueError("no customer bought anything after an earlier date; nothing to learn from")
    assembler = VectorAssembler(inputCols=list(INPUTS), outputCol="features")
    buys = LogisticRegression(labelCol="buys", regParam=0.001, predictionCol="will_buy", probabilityCol="chance", rawPredictionCol="odds")
    # Poisson regression needs no Poisson amounts: it fits their mean without a bias from the logarithm.
    amount = GeneralizedLinearRegression(family="poisson", link="log", labelCol="amount", predictionCol="spend", regParam=0.01, maxIter=50)
    chance = Pipeline(stages=[assembler, buys]).fit(examples)
    spend = amount.fit(assembler.transform(examples.where("buys = 1")))
    return PipelineModel(stages=[*chance.stages, spend])


def spend_forecast(purchases: DataFrame, latest: int, model: PipelineModel) -> DataFrame:
    """Each customer's expected revenue over the three months after ``latest``, ranked."""
    scored = model.transform(measures_at(purchases, [latest])).select(
        "customer", "revenue_last_12m", (vector_to_array("chance")[1] * F.col("spend")).alias("predicted_revenue_3m"))
    return with_rank(scored, [F.desc("predicted_revenue_3m"), F.col("customer")], "opportunity_rank")


def customer_spend_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the exports in ``folder``, save the model and rank all customers."""
    orders = cut_lineage(exported_orders(spark, folder).select("customer", "order_date", "total"), spark)
    latest = orders.agg(F.max(month_number("order_date"))).first()[0]
    purchases = cut_lineage(monthly_purchases(orders), spark)
    model = train_spend_model(purchases, latest)
    ModelStore(spark, MODEL_NAME).save_model(model)
    return spend_forecast(purchases, latest, model)
