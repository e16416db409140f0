"""Parquet tables with insert-only, upsert and full-refresh writes.

Plain Parquet has no MERGE, so every write goes to a new numbered folder and
readers only see folders whose job committed (``_SUCCESS``).  A write that
replaces the table is a snapshot (``v-000007``); a write that only adds rows
is a segment (``seg-000008``).  A table is its newest snapshot plus every
segment numbered after it.  A plan never overwrites the path it reads.
Concurrent writers to one table are not coordinated; that belongs to a catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT, SNAPSHOT = "seg-", "v-"


def _number(name: str) -> int | None:
    for prefix in (SNAPSHOT, SEGMENT):
        if name.startswith(prefix):
            try:
                return int(name[len(prefix):])
            except ValueError:
                return None
    return None


def _same_key(keys: list[str]) -> Column:
    """Rows of ``t`` and ``s`` with one key; a NULL part equals a NULL part."""
    return reduce(Column.__and__, [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])


class TableStore:
    """Tables under one root folder, addressed by relative names."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- folder listing -------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _children(self, name: str) -> list[tuple[int, str, bool]]:
        """(number, folder name, committed) of every numbered write of a table."""
        base = self._Path(self.path(name))
        fs = base.getFileSystem(self._conf)
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            child = status.getPath()
            number = _number(child.getName())
            if status.isDirectory() and number is not None:
                out.append((number, child.getName(), fs.exists(self._Path(child, "_SUCCESS"))))
        return sorted(out)

    def _live(self, name: str) -> list[str]:
        """Committed folders that make up the table now."""
        committed = [(n, c) for n, c, ok in self._children(name) if ok]
        snapshots = [n for n, c in committed if c.startswith(SNAPSHOT)]
        start = snapshots[-1] if snapshots else -1
        return [c for n, c in committed if n >= start and (n == start or c.startswith(SEGMENT))]

    def _next(self, name: str, prefix: str) -> str:
        highest = max([n for n, _, _ in self._children(name)], default=0)
        return f"{self.path(name)}/{prefix}{highest + 1:06d}"

    def exists(self, name: str) -> bool:
        return bool(self._live(name))

    # -- reads ----------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current contents; an empty frame of ``schema`` when nothing is committed."""
        live = self._live(name)
        if not live:
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[f"{self.path(name)}/{c}" for c in live])

    def read_checked(self, name: str, required_columns: list[str]) -> tuple[DataFrame | None, str]:
        """The table, or None with the reason when it or a required column is missing."""
        if not self.exists(name):
            return None, f"table {name} is missing"
        df = self.read(name)
        missing = [c for c in required_columns if c not in df.columns]
        if missing:
            return None, f"table {name} lacks {', '.join(missing)}"
        return df, "ok"

    # -- writes ---------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Full refresh: write a new snapshot and return it as a fresh scan."""
        target = self._next(name, SNAPSHOT)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Blind append: every row is added, repeats included."""
        rows.write.mode("errorifexists").option("compression", "zstd").parquet(self._next(name, SEGMENT))
        return self.read(name, rows.schema)

    def insert_only(self, name: str, source: DataFrame, keys: list[str]) -> DataFrame:
        """Insert source rows whose key is not in the table; nothing is updated.

        ``source`` must already hold one row per key.  Replaying a batch, or
        any part of it, adds nothing.
        """
        if self.exists(name):
            current = self.read(name, source.schema)
            fresh = source.alias("s").join(current.alias("t"), _same_key(keys), "left_anti")
        else:
            fresh = source
        fresh.write.mode("errorifexists").option("compression", "zstd").parquet(self._next(name, SEGMENT))
        return self.read(name, source.schema)

    def upsert(self, name: str, source: DataFrame, keys: list[str]) -> DataFrame:
        """Overwrite every column of matching keys, insert the rest, delete nothing."""
        if not self.exists(name):
            return self.overwrite(name, source)
        current = self.read(name, source.schema)
        kept = current.alias("t").join(source.alias("s"), _same_key(keys), "left_anti")
        return self.overwrite(name, kept.unionByName(source))

    def partial_upsert(self, name: str, source: DataFrame, keys: list[str],
                       update_columns: list[str]) -> DataFrame:
        """Update only ``update_columns`` on match (others survive); insert the rest.

        Columns of new rows that the source lacks are inserted as NULL.
        """
        if not self.exists(name):
            return self.overwrite(name, source)
        current = self.read(name, source.schema)
        s = source.withColumn("_in_src", F.lit(True))
        t = current.withColumn("_in_tgt", F.lit(True))
        joined = t.alias("t").join(s.alias("s"), _same_key(keys), "full_outer")
        cols = []
        for c in source.columns:
            if c in keys:
                cols.append(F.coalesce(f"t.{c}", f"s.{c}").alias(c))
            elif c in update_columns:
                cols.append(F.when(F.col("s._in_src"), F.col(f"s.{c}"))
                            .otherwise(F.col(f"t.{c}")).alias(c))
            else:
                cols.append(F.when(F.col("t._in_tgt"), F.col(f"t.{c}"))
                            .otherwise(F.col(f"s.{c}")).alias(c))
        return self.overwrite(name, joined.select(*cols))

    def update_only(self, name: str, source: DataFrame, keys: list[str],
                    update_columns: list[str]) -> DataFrame:
        """Update ``update_columns`` of rows whose key is in ``source``; insert nothing."""
        current = self.read(name)
        s = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in update_columns]).withColumn(
            "_matched", F.lit(True))
        joined = current.join(s, on=keys, how="left")
        cols = [F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
                if c in update_columns else F.col(c) for c in current.columns]
        return self.overwrite(name, joined.select(*cols))

    def delete_where(self, name: str, predicate) -> DataFrame:
        """Remove rows where ``predicate`` is TRUE (NULL keeps the row)."""
        current = self.read(name)
        return self.overwrite(name, current.filter(~F.coalesce(predicate, F.lit(False))))

    def add_missing_columns(self, name: str, columns: T.StructType) -> DataFrame:
        """Add each absent column as typed NULLs; existing columns are untouched."""
        current = self.read(name)
        missing = [f for f in columns.fields if f.name not in current.columns]
        if not missing:
            return current
        return self.overwrite(name, current.select(
            "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]))
