"""Substring containment between many short needles and a library of texts.

Testing every needle against every text costs needles x texts.  A text that
holds a needle holds each of its three-character pieces, so a needle is only
tested on the texts with its rarest piece (the needle itself, if it is
shorter).  The pieces are an equi-join, which Spark spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def _characters(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ""), "")


def _pieces(size: int) -> Column:
    """Every run of ``size`` characters of the column ``chars``, once; none if there are fewer."""
    begins = F.slice("chars", 1, F.greatest(F.size("chars") - (size - 1), F.lit(0)))
    return F.array_distinct(F.transform(
        begins, lambda c, i: F.concat(c, *(F.get("chars", i + d) for d in range(1, size)))))


def containment_hits(needles: DataFrame, texts: DataFrame, fields: list[str]) -> DataFrame:
    """(needle, text_id, field) for every needle found in a text field.

    ``needles`` has a ``needle`` column (already case-folded, distinct);
    ``texts`` has ``text_id`` plus the (case-folded) ``fields``.  Empty
    needles are found nowhere.
    """
    by_piece = (texts.select("text_id", F.explode(F.array(*fields)).alias("text"))
                .select("text_id", _characters(F.col("text")).alias("chars"))
                .select("text_id", F.explode(F.concat(*(_pieces(n) for n in range(1, PIECE + 1)))).alias("piece"))
                .distinct())
    common = by_piece.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    own = F.when(F.size("chars") < PIECE, F.array("needle")).otherwise(_pieces(PIECE))
    # A needle with a piece that no text holds is in none of them.
    rarest = (needles.where(F.col("needle") != "").select("needle", _characters(F.col("needle")).alias("chars"))
              .select("needle", F.explode(own).alias("piece"))
              .join(common, "piece", "left").groupBy("needle")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece")).alias("rarest"))
              .where("rarest.n > 0").select("needle", "rarest.piece"))
    def hits(name: str) -> Column:
        found = F.filter("needles", lambda n: F.contains(F.col(name), n))
        return F.transform(found, lambda n: F.struct(n.alias("needle"), F.lit(name).alias("field")))

    # The likely needles of a text are tested on it in one row, so its fields move once.
    likely = rarest.join(by_piece, "piece").groupBy("text_id").agg(F.collect_list("needle").alias("needles"))
    return (texts.join(likely, "text_id").select("text_id", F.inline(F.flatten(F.array(*map(hits, fields)))))
            .select("needle", "text_id", "field"))
