"""The facts as declared catalog tables: typed, described and partitioned by event date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.operators import facts
from soukflow.sinks.warehouse import COLUMN_TYPES, FACT_CLUSTERING

PARTITION = "event_date"
COLUMNS = {
    "fact_orders": facts.FACT_ORDERS_COLUMNS,
    "fact_payments": facts.FACT_PAYMENTS_COLUMNS,
    "fact_refunds": facts.FACT_REFUNDS_COLUMNS,
    "fact_shipments": facts.FACT_SHIPMENTS_COLUMNS,
}
#: What each column holds; shipments have no descriptions.
_EVENT = {
    "event_id": "Deterministic hash of the raw payload",
    "order_id": "Foreign key to fact_orders",
    "vendor": "Source system",
}
DESCRIPTIONS = {
    "fact_orders": {
        "order_id": "Standardized unique order identifier",
        "event_time": "Time the order was created or last updated",
        "amount": "Total order value standardized to numeric",
        "vendor": "Source system or legacy indicator",
    },
    "fact_payments": _EVENT
    | {
        "event_time": "Time of payment attempt",
        "amount": "Amount paid",
        "status": "Standardized payment state (SUCCESS, FAILED, etc.)",
    },
    "fact_refunds": _EVENT
    | {"event_time": "Time of refund", "amount": "Amount refunded", "reason": "Standardized refund reason"},
    "fact_shipments": {},
}


def create_facts(spark: SparkSession, database: str, location: str) -> None:
    """Create the database, with its tables below ``location``, and each fact table that is not there yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for table, columns in COLUMNS.items():
        described = DESCRIPTIONS[table]
        declared = [
            f"{name} {COLUMN_TYPES.get(name, 'string')}" + (f" COMMENT '{described[name]}'" if name in described else "")
            for name in columns
        ]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.{table} ({', '.join(declared)}, {PARTITION} date)"
            f" USING parquet PARTITIONED BY ({PARTITION})"
        )


def load_fact(rows: DataFrame, database: str, table: str) -> None:
    """Replace the table's whole content, each date's rows sorted by the table's clustering keys."""
    (
        rows.select(*COLUMNS[table], F.to_date("event_time").alias(PARTITION))
        .hint("rebalance", F.col(PARTITION))
        .sortWithinPartitions(PARTITION, *FACT_CLUSTERING[table])
        .write.insertInto(f"`{database}`.{table}", overwrite=True)
    )


def _described(stored: DataFrame, table: str) -> DataFrame:
    fields = [field for field in stored.schema.fields if field.name != PARTITION]
    nulls = [F.count_if(F.col(field.name).isNull()).alias(field.name) for field in fields]
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment")).cast("string").alias("description"),
            F.col("row_count"),
            F.col(field.name).alias("null_count"),
        )
        for position, field in enumerate(fields, 1)
    ]
    return stored.agg(F.count(F.lit(1)).alias("row_count"), *nulls).select(F.inline(F.array(*rows)))


def data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """Every column of the stored facts with its type, description and number of nulls."""
    return reduce(DataFrame.unionByName, (_described(spark.table(f"`{database}`.{t}"), t) for t in COLUMNS))
