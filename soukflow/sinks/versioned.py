"""Tables kept as numbered versions: ``<path>/version=<n>/``.

A merge reads the current version and writes the next one, so no job ever
overwrites the files it reads, and a stopped merge leaves the previous
version intact.  Readers take the highest complete version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders below ``path`` that start with ``prefix``; none if ``path`` is not there yet."""
    p, fs = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return [name for name in names if name.startswith(prefix)]


def write_text(spark: SparkSession, path: str, name: str, text: str) -> None:
    """Write a small text file into the folder ``path``; readers see it whole or not at all."""
    p, fs = _fs(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    part = hadoop.Path(p, f"_{name}")
    out = fs.create(part, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(part, hadoop.Path(p, name))


def read_last_text(spark: SparkSession, path: str) -> str | None:
    """The text of the file in ``path`` whose name is the last in order, if there is one."""
    p, fs = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    names = [name for name in names if not name.startswith(("_", "."))]
    if not names:
        return None
    stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(p, max(names)))
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions, oldest first."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
            spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), _SUCCESS)
        ):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current(spark: SparkSession, path: str) -> str | None:
    vs = versions(spark, path)
    return None if not vs else os.path.join(path, f"version={vs[-1]}")


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    where = current(spark, path)
    if where is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(where)


def write_next(df: DataFrame, path: str) -> str:
    """Write ``df`` as the version after the current one and return its folder."""
    vs = versions(df.sparkSession, path)
    target = os.path.join(path, f"version={(vs[-1] + 1) if vs else 0}")
    df.write.mode("overwrite").parquet(target)
    return target
