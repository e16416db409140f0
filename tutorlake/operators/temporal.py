"""Point-in-time aggregates without range joins.

``prefix_sums`` answers "sum of these values over history rows with the same
keys and a time strictly before t" for many query times at once.  A range
join would pair every query with every earlier row of its key (quadratic per
key, and one task per hot key).  Instead time is cut into buckets (a minute by
default): totals of all earlier buckets come from a running sum over one row
per (key, active bucket), and the part of the query's own bucket from a window
over that bucket alone.  A task holds either one key's bucket totals (bounded
by the clock: at most 525,600 active minutes a year, however many rows) or one
key-minute of rows, so a key holding a third of all rows is still split.

A trailing window [t - w, t) is prefix(t) - prefix(t - w), which keeps the
lower bound inclusive and the upper bound strict, in microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
MINUTE_MICROS = 60_000_000


def prefix_sums(history: DataFrame, queries: DataFrame, keys: list[str],
                history_time_us: Column, sums: dict[str, Column], query_id: str,
                query_time_col: str = "_qt", bucket_us: int = MINUTE_MICROS) -> DataFrame:
    """Add to ``queries`` one column per entry of ``sums``: the sum of that value
    over ``history`` rows with equal, non-NULL ``keys`` and time < the query's.

    ``queries`` must hold ``keys``, ``query_time_col`` (epoch microseconds) and
    ``query_id``, which tells queries of equal keys apart; its other columns
    pass through.  Sums over no rows are 0.  Four shuffles: bucket totals, their
    running sum per key, the window inside each key-bucket, and one join of the two.
    """
    names = list(sums)
    qcols = [c for c in queries.columns if c not in [*keys, query_time_col]]
    hist = (history.select(*[F.col(k) for k in keys], history_time_us.alias("_t"),
                           *[v.cast("double").alias(n) for n, v in sums.items()])
            .dropna(subset=keys + ["_t"]))
    rows = hist.select(*keys, "_t", F.lit(False).alias("_is_q"), *names,
                       *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in qcols])
    markers = queries.select(*keys, F.col(query_time_col).alias("_t"), F.lit(True).alias("_is_q"),
                             *[F.lit(None).cast("double").alias(n) for n in names], *qcols)
    both = rows.unionByName(markers).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))

    # Totals of every bucket strictly before each bucket (query buckets included).
    buckets = both.groupBy(*keys, "_b").agg(F.max("_is_q").alias("_asked"), *[F.sum(n).alias(n) for n in names])
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select(*keys, "_b", "_asked", *[F.coalesce(F.sum(n).over(earlier), F.lit(0.0))
                                                     .alias(f"_pre_{n}") for n in names]).filter("_asked").drop("_asked")

    # Rows of the query's own bucket strictly before the query time; query rows
    # carry their own columns through the window, so nothing is joined back.
    inside = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    within = both.select(*keys, "_b", "_is_q", F.col("_t").alias(query_time_col), *qcols,
                         *[F.coalesce(F.sum(n).over(inside), F.lit(0.0)).alias(f"_in_{n}")
                           for n in names]).filter(F.col("_is_q"))
    out = within.join(before, on=keys + ["_b"], how="left")
    for n in names:
        out = out.withColumn(n, F.col(f"_in_{n}") + F.coalesce(F.col(f"_pre_{n}"), F.lit(0.0)))
    return out.select(*queries.columns, *names)


def trailing_sums(history: DataFrame, queries: DataFrame, keys: list[str],
                  history_time_us: Column, sums: dict[str, Column], window_us: int,
                  query_id: str, query_time_col: str = "_qt",
                  bucket_us: int = MINUTE_MICROS) -> DataFrame:
    """Sums over history rows with equal keys and time in [t - window, t):
    prefix(t) - prefix(t - window), both ends answered in one pass.

    A query is known by its own columns, so nothing is joined back to it.
    """
    ends = queries.withColumn("_back", F.explode(F.array(F.lit(0), F.lit(window_us)))).withColumn(
        query_time_col, F.col(query_time_col) - F.col("_back"))
    both = prefix_sums(history, ends, keys, history_time_us, sums, query_id, query_time_col, bucket_us)
    own = [F.col(query_time_col) + F.col("_back") if c == query_time_col else F.col(c) for c in queries.columns]
    value = {n: F.when(F.col("_back") == 0, F.col(n)).otherwise(-F.col(n)) for n in sums}
    return both.groupBy(*[v.alias(c) for c, v in zip(queries.columns, own)]).agg(*[F.sum(v).alias(n) for n, v in value.items()])
