"""Readers for the landing folder of daily JSONL files and the legacy JSON-array exports."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

from soukflow.session import cut_lineage

# Ship this module's code with its UDFs, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def relative_path(path: Column, root: str) -> Column:
    """A file's path relative to ``root`` (scheme and trailing slashes ignored)."""
    tail = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(path, rf"{_escape(tail)}/(.*)$", 1)


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def located(text: DataFrame) -> DataFrame:
    """``(path, start, line)`` of a text source's lines: their file and the start of the block they were read in."""
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def numbered(lines: DataFrame, root: str) -> DataFrame:
    """``(source_file, line_no, line)`` from ``located`` lines of files below ``root``.

    A line's number, from 1, is its place in its block after all lines of the
    file's earlier blocks; a final newline does not add a line.  There is one
    offset per block of a file, so the offsets are broadcast and the lines stay
    where they were read.
    """
    block = ["path", "start"]
    lines = cut_lineage(lines.withColumn("at", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    offsets = blocks.select(*block, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(F.broadcast(offsets), block).select(
        relative_path(F.col("path"), root).alias("source_file"),
        (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"),
        "line",
    )


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``*.jsonl`` file below ``root``, with its file and line number.

    Files are read in blocks, so many tasks share a large one.
    """
    text = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.jsonl")
    )
    return numbered(located(text.text(root)), root)


def _elements(text: str) -> list[tuple[int, str]]:
    """Exact texts of the elements of a JSON array document."""
    decoder = json.JSONDecoder()
    out = []
    i = text.index("[") + 1
    n = len(text)
    while True:
        while i < n and text[i] in " \t\r\n,":
            i += 1
        if i >= n or text[i] == "]":
            return out
        _, end = decoder.raw_decode(text, i)
        out.append((len(out), text[i:end]))
        i = end


_ELEMENT = T.StructType([T.StructField("position", T.LongType()), T.StructField("record", T.StringType())])


@F.pandas_udf(T.ArrayType(_ELEMENT))
def _array_elements(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"position": p, "record": r} for p, r in _elements(t)])


def read_json_array_exports(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """One row per element of each JSON-array export file below ``root``.

    An array document cannot be split, so each file is one task; exports
    arrive as many numbered files.  Element texts are kept byte for byte.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(root, wholetext=True)
        .select(relative_path(F.col("_metadata.file_path"), root).alias("dump_file"), "value")
    )
    return files.select("dump_file", F.explode(_array_elements("value")).alias("e")).select(
        "dump_file", "e.position", "e.record"
    )
