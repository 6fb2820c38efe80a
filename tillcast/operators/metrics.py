"""Model quality measures as single aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.ranking import with_prefix_sums


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MAE, RMSE, R squared and MAPE of ``prediction`` against ``label``; no row when empty.

    R squared is 1 when both error and total sums of squares are 0, and 0 when
    only the total is 0. MAPE averages over rows with a non-zero label, 0.0 if none.
    """
    y, p = F.col(label), F.col(prediction)
    err = y - p
    stats = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        F.avg(y).alias("_mean"),
        F.avg(F.when(y != 0, F.abs(err / y))).alias("_mape"),
    )
    # total sum of squares needs the mean: a second pass over the same rows
    sst = df.crossJoin(F.broadcast(stats.select("_mean"))).agg(
        F.sum((y - F.col("_mean")) * (y - F.col("_mean"))).alias("_sst"))
    out = stats.crossJoin(sst).filter(F.col("_n") > 0)
    r2 = (F.when((F.col("_sse") == 0) & (F.col("_sst") == 0), F.lit(1.0))
          .when(F.col("_sst") == 0, F.lit(0.0))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return out.select("mae", "rmse", r2.alias("r2"),
                      F.coalesce(F.col("_mape"), F.lit(0.0)).alias("mape"))


def classification_metrics(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC AUC, accuracy, precision, recall and F1 of scores against 0/1 labels.

    If some score lies strictly between 0 and 1, the predicted class is
    score >= 0.5 and AUC is computed with tied scores counting half; otherwise
    the class is the score cut to an integer and AUC is 0.0. AUC is null when
    the labels hold one class only. Other measures are 0 on a zero denominator.

    AUC is a rank statistic computed on scores grouped first (one row per
    distinct score) and summed over range partitions of them, so no task orders them all.
    """
    y, s = F.col(label).cast("int"), F.col(score).cast("double")
    flags = df.agg(F.max(((s > 0) & (s < 1)).cast("int")).alias("_soft"))
    scored = df.select(y.alias("_y"), s.alias("_s")).crossJoin(F.broadcast(flags))
    pred = F.when(F.col("_soft") == 1, (F.col("_s") >= 0.5).cast("int")).otherwise(
        F.col("_s").cast("int"))
    scored = scored.withColumn("_p", pred)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(((F.col("_p") == 1) & (F.col("_y") == 1)).cast("long")).alias("tp"),
        F.sum(((F.col("_p") == 1) & (F.col("_y") == 0)).cast("long")).alias("fp"),
        F.sum(((F.col("_p") == 0) & (F.col("_y") == 1)).cast("long")).alias("fn"),
        F.sum(((F.col("_p") == 0) & (F.col("_y") == 0)).cast("long")).alias("tn"),
        F.sum(F.col("_y")).alias("pos"),
        F.max("_soft").alias("soft"),
    )
    # AUC: per distinct score, positives and negatives; each positive beats the
    # negatives with a lower score and ties with those at its score (half).
    by_score = scored.groupBy("_s").agg(F.sum(F.col("_y")).alias("p"),
                                        F.sum(1 - F.col("_y")).alias("q"))
    auc_parts = with_prefix_sums(by_score, ["_s"], {"_upto": "q"}).withColumn("_below", F.col("_upto") - F.col("q"))
    auc_sum = auc_parts.agg(F.sum(F.col("p") * (F.col("_below") + F.col("q") / 2.0)).alias("_u"))
    out = counts.crossJoin(auc_sum)
    neg = F.col("n") - F.col("pos")
    auc = (F.when((F.col("pos") == 0) | (neg == 0), F.lit(None).cast("double"))
           .when(F.col("soft") == 1, F.col("_u") / (F.col("pos") * neg))
           .otherwise(F.lit(0.0)))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    f1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0))
    accuracy = F.when(F.col("n") > 0, (tp + F.col("tn")) / F.col("n")).otherwise(F.lit(0.0))
    return out.select(auc.alias("roc_auc"), accuracy.cast("double").alias("accuracy"),
                      precision.cast("double").alias("precision"),
                      recall.cast("double").alias("recall"), f1.cast("double").alias("f1"))
