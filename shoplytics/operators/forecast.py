"""Demand forecasts from daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.flatten import line_items


def category_demand_forecast(tx: DataFrame, products: DataFrame, days: int = 28, half_life: float = 14.0,
                             prior_weeks: float = 2.0) -> DataFrame:
    """Expected ``units`` of each category on each of the ``days`` days after the last order.

    A category's day is its level times the day's share in its week.  The shares come from all past weeks, held towards
    equal days as if ``prior_weeks`` more weeks without a pattern had been seen.  The level is the average of
    past sales without that pattern, in which a day weighs half as much as one ``half_life`` days later.  The last
    day with orders is taken as unfinished: it is not learned from.  Lines without a known category are left out.

    Lines are summed per category and day first, so all that follows works on one small row for each.
    """
    lines = line_items(tx).where("timestamp IS NOT NULL").select("product_id", F.to_date("timestamp").alias("day"), "quantity")
    known = products.where("category_id IS NOT NULL").select("product_id", "category_id")
    sold = (lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("units")).join(known, "product_id")
            .groupBy("category_id", "day").agg(F.sum("units").alias("units")))
    span = lines.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = (sold.select("category_id").distinct().crossJoin(F.broadcast(span))
                .select("category_id", "last", F.explode(F.expr("sequence(first, greatest(first, date_sub(last, 1)))")).alias("day")))
    history = (calendar.join(sold, ["category_id", "day"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("double"))
               .withColumn("weekday", F.weekday("day")))
    usual = history.groupBy("category_id").agg(F.avg("units").alias("usual"))
    shares = (history.join(usual, "category_id").groupBy("category_id", "weekday")
              .agg(((F.sum("units") + prior_weeks * F.first("usual")) / (F.count("*") + prior_weeks) / F.first("usual")).alias("share")))
    weight = F.pow(F.lit(0.5), F.datediff("last", "day") / F.lit(half_life))
    # Weighing sales against the expected share, not dividing each day by it, keeps quiet weekdays from adding noise.
    levels = (history.join(shares, ["category_id", "weekday"]).groupBy("category_id", "last")
              .agg((F.sum(weight * F.col("units")) / F.sum(weight * F.col("share"))).alias("level")))
    coming = levels.select("category_id", "level", F.explode(F.expr(f"sequence(date_add(last, 1), date_add(last, {days}))")).alias("day"))
    return (coming.withColumn("weekday", F.weekday("day")).join(shares, ["category_id", "weekday"], "left")
            .select("category_id", "day", F.coalesce(F.col("level") * F.coalesce("share", F.lit(1.0)), F.lit(0.0)).alias("units"))
            .orderBy("category_id", "day"))
