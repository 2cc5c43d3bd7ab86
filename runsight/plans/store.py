"""Parquet tables of the monitor: staged runs, incidents, marts and the search index.

Plain Parquet has no UPDATE or MERGE, and a job may not overwrite a path it is
reading. The store therefore works in two shapes:

* **Partitioned by day** (staged runs). An upsert writes its batch once, asks the
  key filters of the stored days which of them may hold its keys, and opens only
  those. It writes their new content to a staging folder (which also cuts the
  lineage to the old files), then swaps the days in with dynamic partition
  overwrite. Other days are neither read nor rewritten.
* **Versioned** (everything else). Each full write lands in a new
  ``version=<n>`` folder and readers take the highest version; an append adds
  files to the current version. A failed job leaves the previous version intact.

The store root must be on storage every executor can reach; ``work_root`` takes
it from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runsight.plans.key_filters import key_filters, parts_that_may_hold
from runsight.plans.workspace import work_root

VERSION = "version"
#: Day-partitioned tables hold whole statements; this takes about half the space of Spark's default for them.
CODEC = "zstd"
#: False in the row that stands for a partition without rows.
LIVE = "_live"
#: The folder name that Spark gives to a partition whose value is null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
FILTER_SCHEMA = "blocks long, block long, bits binary, part string"


def part_name(partition: str) -> Column:
    """The name of the folder that a row's partition is stored under."""
    return F.coalesce(F.col(partition).cast("string"), F.lit(NO_VALUE))


class MonitorStore:
    """A folder of monitor tables; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, name: str = "monitor") -> "MonitorStore":
        """A new, empty store under the session's shared work folder."""
        return cls(spark, f"{work_root(spark)}/runsight/{name}-{uuid.uuid4().hex}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _children(self, folder: str) -> list[str]:
        """The names of a folder's files and subfolders; none if it does not exist."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.path(table)}/{VERSION}={version}"

    def current_version(self, table: str) -> int | None:
        """The newest version whose write has finished."""
        found = [int(c.split("=")[1]) for c in self._children(self.path(table)) if c.startswith(f"{VERSION}=")]
        return next((v for v in sorted(found, reverse=True) if "_SUCCESS" in self._children(self._version_path(table, v))), None)

    def read(self, table: str) -> DataFrame | None:
        """The current content of a table, or None if it was never written."""
        version = self.current_version(table)
        if version is not None:
            return self.spark.read.parquet(self._version_path(table, version))
        if not self._children(f"{self.root}/_schema/{table}"):
            return None
        schema = self.spark.read.parquet(f"{self.root}/_schema/{table}").schema
        if not any("=" in c for c in self._children(self.path(table))):
            return self.spark.createDataFrame([], schema).drop(LIVE)
        rows = self.spark.read.schema(schema).parquet(self.path(table))
        return rows.filter(F.col(LIVE)).select(*[c for c in schema.names if c != LIVE])

    # Versioned tables -------------------------------------------------------

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of ``table``, also if it is empty, and return it read back."""
        versions = [int(c.split("=")[1]) for c in self._children(self.path(table)) if c.startswith(f"{VERSION}=")]
        df.write.parquet(self._version_path(table, max(versions, default=-1) + 1))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add rows to the current version of ``table`` (version 0 if new)."""
        version = self.current_version(table)
        if version is None:
            return self.overwrite(table, df)
        df.write.mode("append").parquet(self._version_path(table, version))
        return self.read(table)

    # Day-partitioned tables -------------------------------------------------

    def parts(self, table: str) -> set[str]:
        """The partition values that a table's folder holds, as text."""
        return self._parts(self.path(table))

    def _parts(self, folder: str) -> set[str]:
        return {unquote(c.split("=", 1)[1]) for c in self._children(folder) if "=" in c}

    def _staged(self, table: str, df: DataFrame) -> DataFrame:
        """Write rows that are used several times to a folder of their own and return them read back."""
        path = f"{self.root}/_staging/{table}-{uuid.uuid4().hex}"
        df.write.option("compression", CODEC).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write_filters(self, table: str, keys: DataFrame, mode: str) -> None:
        """Write the key filters of the partitions in ``keys``; those of other partitions stay."""
        writer = key_filters(keys).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("part")
        writer.parquet(f"{self.root}/_keys/{table}")

    def write_partitioned(self, table: str, df: DataFrame, partition: str, mode: str = "overwrite", key: str | None = None) -> DataFrame:
        """Write ``df`` partitioned by ``partition``; ``mode`` is overwrite or append.

        Key filters that the new rows outdate are extended if ``key`` names the
        key, and else dropped; the next upsert makes those that are missing.
        """
        filters = f"{self.root}/_keys/{table}"
        if known := self._parts(filters):
            if mode == "append" and key:
                df = self._staged(table, df)
                keys = df.select(part_name(partition).alias("part"), F.col(key).alias("key"))
                self._write_filters(table, keys.filter(F.col("part").isin(*known)), "append")
            else:
                self.spark.createDataFrame([], FILTER_SCHEMA).write.mode("overwrite").partitionBy("part").parquet(filters)
        rows = df.withColumn(LIVE, F.lit(True))
        if not self._children(f"{self.root}/_schema/{table}"):
            rows.limit(0).write.parquet(f"{self.root}/_schema/{table}")
        rows.write.mode(mode).option("compression", CODEC).partitionBy(partition).parquet(self.path(table))
        return self.read(table)

    def parts_holding(self, table: str, keys: DataFrame, key: str, partition: str, among: Iterable[str] | None = None) -> set[str]:
        """The partitions (of ``among``, or all) with stored rows that share a ``key`` with ``keys``.

        Only the partitions that their filters name, or that have none, are opened for their keys.
        """
        stored = self.read(table)
        parts = self.parts(table) if among is None else set(among)
        if stored is None or not parts:
            return set()
        wanted = keys.select(F.col(key).alias("key")).distinct()
        filtered = parts & self._parts(f"{self.root}/_keys/{table}")
        likely = parts - filtered
        if filtered:
            filters = self.spark.read.schema(FILTER_SCHEMA).parquet(f"{self.root}/_keys/{table}").filter(F.col("part").isin(*filtered))
            likely |= {r["part"] for r in parts_that_may_hold(filters, wanted).collect()}
        if not likely:
            return set()
        stored = stored.select(part_name(partition).alias("part"), F.col(key).alias("key")).filter(F.col("part").isin(*likely))
        return {r["part"] for r in stored.join(wanted, "key", "left_semi").select("part").distinct().collect()}

    def upsert(
        self,
        table: str,
        batch: DataFrame,
        key: str,
        partition: str,
        order: str | None = None,
    ) -> DataFrame:
        """Replace stored rows that share ``key`` with batch rows; add the rest.

        With ``order`` a batch row replaces a stored row only when its ``order``
        value is not lower (NULL lowest), so an older record never overwrites a
        newer one. Only partitions holding batch rows, or stored rows they
        replace, are read and rewritten.
        """
        stored = self.read(table)
        if stored is None:
            return self.write_partitioned(table, batch, partition)
        cols = stored.columns
        batch = self._staged(table, batch.select(*cols))
        # Partitions such as days are bounded by the table's retention, so their names fit the driver.
        touched = {r[0] for r in batch.select(part_name(partition)).distinct().collect()}
        touched |= self.parts_holding(table, batch, key, partition, self.parts(table) - touched)
        if not touched:
            return stored
        affected = stored.filter(part_name(partition).isin(*touched))
        rank = [F.col("_from_batch").desc()]
        if order is not None:
            rank = [F.col(order).desc_nulls_last()] + rank
        merged = (
            affected.withColumn("_from_batch", F.lit(False))
            .unionByName(batch.withColumn("_from_batch", F.lit(True)))
            .withColumn("_rn", F.row_number().over(Window.partitionBy(key).orderBy(*rank)))
            .filter(F.col("_rn") == 1)
            .select(*cols)
        )
        kept = self._staged(table, merged).withColumn(LIVE, F.lit(True))
        # The filters come first and know old and new keys, so they are right whether or not the next write ends.
        # Partitions that have none yet get theirs as well.
        outdated = touched | self.parts(table) - self._parts(f"{self.root}/_keys/{table}")
        known = stored.filter(part_name(partition).isin(*outdated)).unionByName(batch)
        self._write_filters(table, known.select(part_name(partition).alias("part"), F.col(key).alias("key")), "overwrite")
        # A day that has lost its last row is overwritten too, by a row that readers leave out.
        names = self.spark.createDataFrame([(None if t == NO_VALUE else t,) for t in sorted(touched)], "part string")
        days = names.select(F.col("part").cast(stored.schema[partition].dataType).alias(partition))
        emptied = F.broadcast(days).join(kept, partition, "left_anti").withColumn(LIVE, F.lit(False))
        (
            kept.unionByName(emptied, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", CODEC)
            .partitionBy(partition)
            .parquet(self.path(table))
        )
        return self.read(table)


def materialize_table(store: MonitorStore, df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` with ``df`` (as a new version) and return it read back."""
    return store.overwrite(name, df)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` for SQL in this session; nothing is computed."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
