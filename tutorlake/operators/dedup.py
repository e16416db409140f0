"""Keep one row per key by an explicit order.

A grouped ``min`` over a struct whose leading fields are the sort keys picks
the first row of each key.  Unlike a ``row_number`` window it aggregates
partially before the shuffle, so a key repeated millions of times is folded
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.operators.sizing import stored_keys


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending), then by all columns.

    Use ``F.col(c).isNull()`` ahead of ``F.col(c)`` to sort NULLs last.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_m"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col("_m").getField(c).alias(c) for c in rest]).select(*df.columns)


def landed_first(df: DataFrame, keys: list[str]) -> DataFrame:
    """First-landed row per non-NULL key: earliest ingestion, then smallest body.

    NULLs sort last on both; remaining ties fall to the whole row, so the
    choice never depends on partitioning.  Only rows whose key repeats are
    compared, so the bodies of all others stay where they are read.
    """
    keyed = repeated_key_flag(df.dropna(subset=keys), keys, "_again")
    first = first_per_key(keyed.where("_again").drop("_again"), keys, [
        F.col("ingestion_time").isNull(), F.col("ingestion_time"),
        F.col("raw_payload").isNull(), F.col("raw_payload")])
    return keyed.where("not _again").drop("_again").unionByName(first)


def likely_repeats(df: DataFrame, keys: list[str]) -> tuple[DataFrame, bool]:
    """The keys of all rows whose key may occur more than once, and whether these keys are few.

    Keys are counted by an 8-byte hash, so most unique ones are left out without being moved.
    """
    code = F.xxhash64(*keys)
    hashes, few = stored_keys(df.select(code.alias("_code")).groupBy("_code").count().where("count > 1").select("_code"))
    return df.select(*keys, code.alias("_code")).join(
        F.broadcast(hashes) if few else hashes, "_code", "left_semi").drop("_code"), few


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row with the exact number of different values of a column, NULL aside.

    Only values whose short hash repeats are compared themselves.
    """
    values = df.select(column).dropna()
    likely = likely_repeats(values, [column])[0].agg(F.count("*").alias("_rows"), F.count_distinct(column).alias("_values"))
    return values.agg(F.count("*").alias("_all")).crossJoin(likely).select((F.col("_all") - F.col("_rows") + F.col("_values")).alias(name))


def repeated_key_flag(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Flag every row whose key occurs more than once (NULL keys form one group).

    Keys are first counted by an 8-byte hash, and only those whose hash repeats
    are then compared themselves.  If these are few, as they should be, they go
    to the rows, which are not shuffled at all.
    """
    likely, few = likely_repeats(df, keys)
    repeats = (likely.groupBy(*[F.col(k).alias(f"_rk_{k}") for k in keys]).count().where("count > 1").drop("count")
               .withColumn(flag, F.lit(True)))
    joined = df.join(F.broadcast(repeats) if few else repeats, on=[df[k].eqNullSafe(repeats[f"_rk_{k}"]) for k in keys], how="left")
    return joined.drop(*[f"_rk_{k}" for k in keys]).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def missing_key_flag(df: DataFrame, parent: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Flag rows with no ``parent`` row of equal, non-NULL keys.

    Only keys are compared with the parent's; those it lacks, if few, go to the rows.
    """
    lost, few = stored_keys(df.select(*keys).dropna().distinct().join(parent.select(*keys), keys, "left_anti")
                            .select(*[F.col(k).alias(f"_rk_{k}") for k in keys]))
    lost = lost.withColumn(flag, F.lit(True))
    joined = df.join(F.broadcast(lost) if few else lost, on=[df[k] == lost[f"_rk_{k}"] for k in keys], how="left")
    unset = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    return joined.drop(*[f"_rk_{k}" for k in keys]).withColumn(flag, F.coalesce(F.col(flag), unset))
