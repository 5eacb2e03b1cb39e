"""Which active users are about to stay away."""

from __future__ import annotations

import datetime
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.dates import epoch_seconds
from shoplytics.session import written

ABSENCE = datetime.timedelta(days=30)
# Few users leave in a month, so more features than these fit chance.
FEATURES = ["visits", "orders", "idle_days"]


def user_moments(sessions: DataFrame, tx: DataFrame) -> DataFrame:
    """Every moment at which a user was active: session starts and orders."""
    return (sessions.select("user_id", F.col("start_time").alias("at"), F.lit(1).alias("visit"))
            .union(tx.select("user_id", "timestamp", F.lit(0))).where("user_id IS NOT NULL AND at IS NOT NULL"))


def activity_before(users: DataFrame, moments: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Users active before ``cutoff``, what they did until then, and ``churned``: not active in the 30 days from it on."""
    until = F.lit(cutoff)
    before, visit = F.col("at") < until, F.col("visit") == 1
    seen = (moments.where(F.col("at") < F.lit(cutoff + ABSENCE)).groupBy("user_id")
            .agg(F.count_if(before & visit).alias("visits"), F.count_if(before & ~visit).alias("orders"),
                 F.max(F.when(before, F.col("at"))).alias("last"), F.count_if(~before).alias("later"))
            .where("last IS NOT NULL"))
    idle_days = (epoch_seconds(until) - epoch_seconds("last")) / 86400
    return users.select("user_id").join(seen, "user_id").select(
        "user_id", (F.col("later") == 0).alias("churned"), F.log1p("visits").alias("visits"), F.log1p("orders").alias("orders"),
        F.log1p(idle_days).alias("idle_days"))


def churn_risk(users: DataFrame, sessions: DataFrame, tx: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """For every user active before ``cutoff``: whether they stayed away for 30 days, and the chance expected beforehand.

    The chance is learned one month earlier, where it is known by ``cutoff`` who stayed away, so nothing later is used.
    The fewer users there are to learn from, the more the weights are held back.  If nobody was active a month earlier,
    every chance is 0.5; if all users then did the same, it is their smoothed share.
    """
    moments = user_moments(sessions, tx)
    past = written(activity_before(users, moments, cutoff - ABSENCE), "churn-past")
    now = activity_before(users, moments, cutoff)
    total, gone = past.agg(F.count("*"), F.count_if("churned")).first()
    share = (gone + 1) / (total + 2)
    if gone in (0, total):
        return now.select("user_id", "churned", F.lit(share).alias("churn_chance"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", regParam=1 / math.sqrt(total + 100))]).fit(
            past.withColumn("label", F.col("churned").cast("double")))
    return model.transform(now).select(
        "user_id", "churned", vector_to_array("probability")[1].alias("churn_chance"))
