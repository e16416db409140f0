"""Dense numbering and next-row lookups that stay bounded under hot keys.

A window partitioned by a data key runs each key in one task, so a key that
holds a third of the rows holds a third of the work in a single task.  Here
rows are range-partitioned on (group, order) instead: partitions are equal in
size whatever the key skew.  Each partition numbers its rows locally; a group
split across partitions is stitched with a per-(partition, group) offset.
Each partition boundary cuts at most one group, so at most (partitions - 1)
offsets are non-zero and that table is small enough to broadcast.

The range assignment comes from sampling, so it is pinned by a reliable
checkpoint (in the session's shared checkpoint folder) before it is used twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranged(df: DataFrame, cols: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in cols])
            .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)


def _on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_g_{c}"]) for c in cols])


def _cut(ranged: DataFrame, groups: list[str]) -> DataFrame:
    """Rows of the groups that may lie in several partitions: each but its first part begins a partition.

    All other groups are whole where they are, so they are not compared across partitions.
    """
    if not groups:
        return ranged
    first = ranged.groupBy("_pid").agg(F.min(F.struct(*groups)).alias("_f")).select(
        *[F.col(f"_f.{c}").alias(f"_g_{c}") for c in groups]).distinct()
    return ranged.join(F.broadcast(first), on=_on(ranged, first, groups), how="left_semi")


def dense_index(df: DataFrame, order_cols: list[str], out_col: str,
                offset: Column | int = 0, partitions: int | None = None,
                group_cols: list[str] | None = None) -> DataFrame:
    """Number rows 1..n within each group (the whole frame when no group) in
    ``order_cols`` order, NULLs first, plus ``offset``.  Order must be unique."""
    groups = list(group_cols or [])
    ranged = _ranged(df, groups + order_cols, partitions)
    # Whole partitions move, so neighbours stay together: they compress well, and later sums fold them where they lie.
    local = ranged.repartition("_pid").withColumn("_rn", F.row_number().over(
        Window.partitionBy("_pid", *groups).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])))
    counts = _cut(ranged, groups).groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.select("_pid", *[F.col(c).alias(f"_g_{c}") for c in groups],
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
               .filter(F.col("_off") > 0).withColumnRenamed("_pid", "_g_pid"))
    cond = (local["_pid"] == offsets["_g_pid"])
    if groups:
        cond = cond & _on(local, offsets, groups)
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return (local.join(F.broadcast(offsets), on=cond, how="left")
            .withColumn(out_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn") + off).cast("int"))
            .drop("_pid", "_rn", "_off", "_g_pid", *[f"_g_{c}" for c in groups]))


def next_in_group(df: DataFrame, group_cols: list[str], order_col: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """The next larger ``order_col`` value within each group (NULL for the last),
    like ``lead`` over the group but without one task per group."""
    ranged = _ranged(df, group_cols + [order_col], partitions)
    local = ranged.withColumn(out_col, F.lead(order_col).over(
        Window.partitionBy("_pid", *group_cols).orderBy(order_col)))
    firsts = _cut(ranged, group_cols).groupBy("_pid", *group_cols).agg(F.min(order_col).alias("_first"))
    following = Window.partitionBy(*group_cols).orderBy("_pid")
    carry = (firsts.select("_pid", *[F.col(c).alias(f"_g_{c}") for c in group_cols],
                           F.lead("_first").over(following).alias("_carry"))
             .filter(F.col("_carry").isNotNull()).withColumnRenamed("_pid", "_g_pid"))
    cond = (local["_pid"] == carry["_g_pid"]) & _on(local, carry, group_cols)
    return (local.join(F.broadcast(carry), on=cond, how="left")
            .withColumn(out_col, F.coalesce(F.col(out_col), F.col("_carry")))
            .drop("_pid", "_carry", "_g_pid", *[f"_g_{c}" for c in group_cols]))


def stable_keys(source: DataFrame, existing: DataFrame, natural_key: list[str],
                key_col: str) -> DataFrame:
    """Keep the key of every natural key already in ``existing``; number new ones
    after the largest existing key, in natural-key order."""
    known = existing.select(*natural_key, key_col)
    with_old = source.join(known, on=natural_key, how="left")
    old = with_old.filter(F.col(key_col).isNotNull())
    new = with_old.filter(F.col(key_col).isNull()).drop(key_col)
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_top"))
    numbered = dense_index(new.crossJoin(top), natural_key, key_col, offset=F.col("_top")).drop("_top")
    return old.unionByName(numbered.select(*old.columns))
