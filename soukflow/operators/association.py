"""Association rules between the SKUs of a basket, from frequent sets of any size."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.session import cut_lineage

LEAST_SUPPORT = "0.001"
LEAST_CONFIDENCE = "0.1"
_COLUMNS = "antecedent array<string>, consequent string, baskets bigint, support double, confidence double, lift double"


def _reaches(part: Column, whole: Column, least: str) -> Column:
    """Whether ``part / whole >= least``, in whole numbers, so that equality counts."""
    above, below = Decimal(least).as_integer_ratio()
    return part * F.lit(below) >= whole * F.lit(above)


def sku_association_rules(
    baskets: DataFrame, least_support: str = LEAST_SUPPORT, least_confidence: str = LEAST_CONFIDENCE
) -> DataFrame:
    """Rules "baskets with these SKUs also hold that one", with their support, confidence and lift.

    ``baskets`` holds one array ``skus`` of distinct SKUs per order; empty ones do
    not count.  Both limits are decimal numbers as text.  Frequent sets come from
    pattern growth, which deals the baskets by SKU; the rules join the sets' counts.
    """
    spark = baskets.sparkSession
    filled = cut_lineage(baskets.filter(F.size("skus") > 0).select("skus"))
    total = filled.count()
    if not total:
        return spark.createDataFrame([], _COLUMNS)
    # a little lower, as rounding must not lose sets right at the limit
    growth = FPGrowth(itemsCol="skus", minSupport=float(least_support) * (1 - 1e-9), minConfidence=1.0)
    found = growth.fit(filled).freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    sets = cut_lineage(found.filter(_reaches(F.col("baskets"), F.lit(total), least_support)))

    rules = sets.filter(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    singles = sets.filter(F.size("items") == 1)
    consequents = singles.select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return (
        rules.join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .filter(_reaches(F.col("baskets"), F.col("with_antecedent"), least_confidence))
        .select(
            "antecedent",
            "consequent",
            "baskets",
            (F.col("baskets") / total).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("with_consequent") / total)).alias("lift"),
        )
    )
