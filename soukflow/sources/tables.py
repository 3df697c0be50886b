"""Declared schemas of the input tables and readers for their Parquet copies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
LEGACY_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)
FX_RATES_SCHEMA = T.StructType(
    [T.StructField("rate_date", T.DateType()), T.StructField("usd_ngn", T.DoubleType())]
)
FIELD_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("json_path", T.StringType()),
        T.StructField("value_format", T.StringType()),
        T.StructField("preference", T.IntegerType()),
    ]
)

SCHEMAS = {
    "live_lines": LIVE_LINES_SCHEMA,
    "legacy_records": LEGACY_RECORDS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
    "field_aliases": FIELD_ALIASES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_fx_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ``date,USDNGN`` rate file, read with a declared schema."""
    csv_schema = T.StructType(
        [T.StructField("rate_date", T.DateType()), T.StructField("usd_ngn", T.DoubleType())]
    )
    return spark.read.schema(csv_schema).option("header", True).csv(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows when the scan yields fewer splits than the cluster has cores.

    Parsing lines is CPU-bound per row.  A large landing area arrives as many
    files and splits on its own, and is left untouched; a small one that lands
    as a single file would otherwise be parsed by one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
