"""Fixity of web archives: Merkle trees over WARC records, compared between two copies.

Each record has a hash.  Records that begin in the same range of offsets share
a leaf of the archive's tree, and so many neighbouring nodes share a parent.
Two copies are compared from the roots down, and only below nodes that differ,
so that a damaged record is found without looking at the sound ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.llm.cluster import kept

LEAF_BYTES, CHILDREN, LEVELS = 1 << 18, 16, 5


def warc_records(pages: DataFrame, per_archive: int = 2000) -> DataFrame:
    """Pages as WARC records, laid one behind the other in archives.

    ``pages`` has page_id, url and html; gives archive, offset, record_id and
    content.  An archive takes the pages of ``per_archive`` consecutive ids.
    A null url or html is written as an empty one; pages without an id are
    left out.
    """
    html, url = (F.coalesce(F.col(c), F.lit("")) for c in ("html", "url"))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url,
                    F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
                    F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
                    F.lit("\r\n\r\n"))
    before = (Window.partitionBy("archive").orderBy("record_id", "content")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pages.where("page_id is not null")
            .select(F.floor(F.col("page_id") / per_archive).alias("archive"), F.col("page_id").alias("record_id"),
                    F.concat(head, html, F.lit("\r\n\r\n")).alias("content"))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("content").cast("long")).over(before), F.lit(0)))
            .select("archive", "offset", "record_id", "content"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Hash of each record's place and content; a null content differs from an empty one."""
    return records.select("archive", F.coalesce("offset", F.lit(-1)).alias("offset"), "record_id", F.sha2(F.concat_ws(
        ":", F.col("offset").cast("string"), F.sha2("content", 256)), 256).alias("hash"))


def merkle_tree(hashes: DataFrame) -> DataFrame:
    """All nodes of the archives' trees: (archive, level, node, hash); leaves have level 0."""

    def parents(below: DataFrame, node, order: str) -> DataFrame:
        return below.groupBy("archive", node.alias("node")).agg(F.sha2(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct(order, "hash"))), lambda x: x["hash"]), ""), 256).alias("hash"))

    level = kept(parents(hashes, F.floor(F.col("offset") / LEAF_BYTES), "offset"))
    tree = level.withColumn("level", F.lit(0))
    for number in range(1, LEVELS + 1):
        level = parents(level, F.floor(F.col("node") / CHILDREN), "node")
        tree = tree.unionByName(level.withColumn("level", F.lit(number)))
    return kept(tree)


def damaged_records(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Records that differ between two copies of archives: (archive, offset, record_id, damage).

    Both have archive, offset, record_id and content.  ``damage`` is
    'changed', 'missing' from the copy, or 'added' to it.  Records at a null
    offset are compared as if they stood before the archive's begin.  Records
    of one copy that share archive and offset are compared as a set.
    """
    ours, theirs = (kept(record_hashes(x)) for x in (original, copy))
    trees = [merkle_tree(x) for x in (ours, theirs)]
    differing = None
    for level in range(LEVELS, -1, -1):
        a, b = (t.where(F.col("level") == level).select("archive", "node", F.col("hash").alias(name))
                for t, name in zip(trees, ("ours", "theirs")))
        if differing is not None:
            a, b = (x.join(differing, (x["archive"].eqNullSafe(differing.above)) & (
                F.floor(x["node"] / CHILDREN) == differing.parent), "left_semi") for x in (a, b))
        # Kept, as both sides of the next level read it: else the plan would double with each level.
        differing = kept(_matched(a, b, "node").where(~F.col("ours").eqNullSafe(F.col("theirs")))
                         .select(F.col("archive").alias("above"), F.col("node").alias("parent")))
    suspect = [x.join(differing, x["archive"].eqNullSafe(differing.above)
                      & (F.floor(x["offset"] / LEAF_BYTES) == differing.parent), "left_semi")
               .groupBy("archive", "offset").agg(F.min("record_id").alias(f"{name}_id"),
                                                 F.array_sort(F.collect_list("hash")).alias(name))
               for x, name in ((ours, "ours"), (theirs, "theirs"))]
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return (_matched(*suspect, "offset").where(~F.col("ours").eqNullSafe(F.col("theirs")))
            .select("archive", "offset", F.coalesce("ours_id", "theirs_id").alias("record_id"), damage.alias("damage")))


def _matched(a: DataFrame, b: DataFrame, place: str) -> DataFrame:
    """Full outer join of rows at the same archive, null or not, and place."""
    a, b = a.alias("a"), b.alias("b")
    on = F.col("a.archive").eqNullSafe(F.col("b.archive")) & (F.col(f"a.{place}") == F.col(f"b.{place}"))
    return a.join(b, on, "full").select(
        F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce(f"a.{place}", f"b.{place}").alias(place),
        *(f"a.{c}" for c in a.columns if c not in ("archive", place)),
        *(f"b.{c}" for c in b.columns if c not in ("archive", place)))
