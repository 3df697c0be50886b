"""Tables of which a merge replaces single partitions.

``<path>/files/version=<n>/<column>=<value>/`` holds a partition as the n-th merge
wrote it, and ``<path>/parts/<n>.json`` lists the partitions that count after it.
Partitions that a merge leaves alone keep their files, one that becomes empty
leaves the list, and a stopped merge changes nothing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.sinks import versioned


def _same(left: DataFrame, right: DataFrame, key: str) -> Column:
    return left[key].eqNullSafe(right[key])


@dataclass(frozen=True)
class PartitionedTable:
    """``schema`` names the columns, ``column`` and ``kind`` the partition column, which is stored besides them."""

    path: str
    schema: str
    column: str
    kind: str = "date"

    def _parts(self, spark: SparkSession) -> tuple[int, dict[str, int]]:
        """Number of the last merge, and folder names of the partitions that count with the version of their files."""
        text = versioned.read_last_text(spark, os.path.join(self.path, "parts"))
        found = json.loads(text) if text else {"version": -1, "parts": {}}
        return found["version"], found["parts"]

    def _read(self, spark: SparkSession, parts: dict[str, int]) -> DataFrame:
        schema = f"{self.schema}, version int, {self.column} {self.kind}"
        if not parts:
            return spark.createDataFrame([], schema).drop("version")
        files = os.path.join(self.path, "files")
        folders = [os.path.join(files, f"version={version}", folder) for folder, version in sorted(parts.items())]
        return spark.read.schema(schema).option("basePath", files).parquet(*folders).drop("version")

    def read(self, spark: SparkSession, only: Iterable | None = None) -> DataFrame:
        """All rows with their partition value, or those of the partitions ``only``; None names the null one."""
        _, parts = self._parts(spark)
        if only is not None:
            wanted = {self._folder(value) for value in only}
            parts = {folder: version for folder, version in parts.items() if folder in wanted}
        return self._read(spark, parts)

    def _folder(self, value) -> str:
        return f"{self.column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def replace(self, rows: DataFrame, values: list) -> None:
        """Make ``rows`` the whole content of the partitions ``values``, of which some may have no row left."""
        spark = rows.sparkSession
        last, parts = self._parts(spark)
        version, replaced = last + 1, {self._folder(value) for value in values}
        target = os.path.join(self.path, "files", f"version={version}")
        rows.hint("rebalance", F.col(self.column)).write.mode("overwrite").partitionBy(self.column).parquet(target)
        parts = {folder: old for folder, old in parts.items() if folder not in replaced}
        parts |= dict.fromkeys(versioned.folders(spark, target, f"{self.column}="), version)
        listed = json.dumps({"version": version, "parts": parts})
        versioned.write_text(spark, os.path.join(self.path, "parts"), f"{version:08}.json", listed)

    def merge(self, key: str, touched: DataFrame, fresh: DataFrame, values: list | None = None) -> list:
        """Replace the rows whose ``key`` is in ``touched`` by ``fresh``; returns the partitions rewritten.

        ``fresh`` has the partition column too.  ``values`` are the partitions
        of all old and new rows, if known.  Otherwise ``fresh`` is read more than
        once, and if ``touched`` has the partition column as well, the key alone
        decides it; if not, the stored keys are read to find where the old rows
        are.  Null keys are equal.
        """
        spark = fresh.sparkSession
        if values is None:
            held = touched
            if self.column not in touched.columns:
                stored = self.read(spark)
                held = stored.join(touched, _same(stored, touched, key), "left_semi")
                held = held.select(self.column).union(fresh.select(self.column))
            # one value per partition at most
            values = [row[0] for row in held.select(self.column).distinct().collect()]
        if values:
            old = self.read(spark, values)
            self.replace(old.join(touched, _same(old, touched, key), "left_anti").unionByName(fresh), values)
        return values


def any_of(column: Column, values: list) -> Column:
    """Whether ``column`` equals one of ``values``, of which one may be None."""
    known = column.isin([value for value in values if value is not None])
    return reduce(Column.__or__, [F.coalesce(known, F.lit(False))] + [column.isNull()] * (None in values))
