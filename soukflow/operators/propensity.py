"""Refund propensity: a logistic model over order features, trained with Spark ML.

Orders created before a cutoff are the training set, labelled by whether any
refund event names them.  Every order that has no refund yet is open, whatever
its age, and gets a refund probability.  Features are
plain per-order aggregates joined on order id: NGN value, currency, vendor,
update count, payment count and timing, line count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.session import cut_lineage

#: Orders of the last days are too young for their label to count.
UNSETTLED_DAYS = 14
NUMERIC_FEATURES = ("log_value", "is_usd", "updates", "payments", "paid_before_created", "lines")


def order_features(
    order_amounts: DataFrame, state: DataFrame, payments: DataFrame, line_counts: DataFrame
) -> DataFrame:
    """One feature row per created order."""
    pay = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.min("event_time").alias("first_paid_at"))
    )
    base = state.filter("has_creation").select("order_id", "created_at", "vendor", "currency", "updates")
    return (
        base.join(order_amounts.select("order_id", "amount_ngn"), "order_id", "left")
        .join(pay, "order_id", "left")
        .join(line_counts, "order_id", "left")
        .select(
            "order_id",
            "created_at",
            F.coalesce("vendor", F.lit("unknown")).alias("vendor_name"),
            F.log1p(F.greatest(F.coalesce("amount_ngn", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
            (F.col("currency") == "USD").cast("double").alias("is_usd"),
            F.col("updates").cast("double").alias("updates"),
            F.coalesce("payments", F.lit(0)).cast("double").alias("payments"),
            F.coalesce(F.col("first_paid_at") < F.col("created_at"), F.lit(False)).cast("double").alias(
                "paid_before_created"
            ),
            F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        )
        .na.fill(0.0, list(NUMERIC_FEATURES))
    )


def refund_propensity(features: DataFrame, refunds: DataFrame, unsettled: int = UNSETTLED_DAYS) -> DataFrame:
    """Refund probability of each order without a refund, from a model fitted on settled orders."""
    refunded = (
        refunds.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("label", F.lit(1.0))
    )
    labelled = cut_lineage(
        features.join(refunded, "order_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    )
    cutoff = F.date_sub(labelled.select(F.max("created_at")).scalar(), unsettled)
    train = labelled.filter(F.to_date("created_at") < cutoff)
    open_orders = labelled.filter(F.col("label") == 0.0)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="vendor_name", outputCol="vendor_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["vendor_idx"], outputCols=["vendor_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "vendor_vec"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(open_orders)
    return scored.select(
        "order_id",
        F.col("vendor_name").alias("vendor"),
        "created_at",
        vector_to_array("probability")[1].alias("refund_probability"),
    )
