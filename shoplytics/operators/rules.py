"""Association rules: who buys these products also buys that one."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.session import written


def basket_association_rules(tx: DataFrame, least_baskets: int = 3, least_share: float = 1 / 5000,
                             least_confidence: float = 0.1) -> DataFrame:
    """All rules from a set of products to one more, with ``support``, ``confidence`` and ``lift``.

    A basket is the set of an order row's products.  A rule is kept if its products are together in at
    least ``least_baskets`` baskets and ``least_share`` of all, and if at least ``least_confidence`` of the baskets with the
    ``antecedent`` (ids in order, joined by commas) also hold the ``consequent``.

    The frequent sets come from FP-growth, which deals the baskets by their products and grows the sets of each
    product in its own task.  Each frequent set is then joined with its subsets that lack one product.
    """
    baskets = written(tx.select(F.array_distinct(F.filter("items.product_id", lambda p: p.isNotNull())).alias("items"))
                      .where("size(items) > 0"), "baskets")
    n = baskets.count()
    enough = max(least_baskets, math.ceil(least_share * n - 1e-9))
    # Half a basket less, as the share is turned back into a number of baskets and rounded up.
    model = FPGrowth(minSupport=min(1.0, (enough - 0.5) / max(1, n)), minConfidence=1.0,
                     numPartitions=int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))).fit(baskets)
    sets = written(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), "frequent-sets")
    rules = (sets.where("size(items) > 1").select("items", "freq", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_except("items", F.array("consequent"))))
    alone = sets.where("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    return (rules.join(sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("given")), "antecedent")
            .withColumn("confidence", F.col("freq") / F.col("given")).where(F.col("confidence") >= least_confidence)
            .join(alone, "consequent")
            .select(F.array_join("antecedent", ",").alias("antecedent"), "consequent", F.col("freq").alias("support"),
                    "confidence", (F.col("confidence") * n / F.col("alone")).alias("lift")))
