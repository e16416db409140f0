"""Merkle manifest of a dataset: one root over all rows, and for each row a proof that leads to it.

Rows of a group are leaves in a fixed order.  Runs of eight nodes become one
node a level up, until the group has a single one; the groups' last nodes then
become one root in the same way.

Proofs are found by pointer jumping.  Every run knows its members and the run
above it.  A join of the runs with themselves appends to each run the stretch
of the run that it points to, and takes over that run's pointer.  So each join
doubles the distance, and a tree of sixteen levels takes four of them.  Leaves
join the runs only at the end, eight to a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.cluster import kept, numbered

RUN_BITS = 3
RUN = 1 << RUN_BITS
#: The tree over the groups' own roots; groups are numbered from 0.
TOP = -1


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows of values look alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def siblings(proof: Column) -> Column:
    """The proof's digests, level by level and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "")


def _above(level: Column, many: bool) -> Column:
    """Where the run lies that holds a node of columns part, at and n; null above the root."""
    next_up = F.struct(F.col("part").alias("part"), (level + 1).alias("level"),
                       F.shiftright("at", RUN_BITS).alias("at"))
    over = F.struct(F.lit(TOP).cast("long").alias("part"), F.lit(1).alias("level"),
                    F.shiftright("part", RUN_BITS).alias("at"))
    return F.when(F.col("n") > 1, next_up).when((F.col("part") != TOP) & F.lit(many), over)


def _tree(nodes: DataFrame, largest: int, many: bool) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level over ``nodes`` (part, at, n, digest), and the last node of each part.

    ``n`` is the number of nodes that the part has at the level.
    """
    levels, last = [], nodes.where("n = 1").select("part", "digest")
    while largest > 1:
        members = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"])
        runs = (nodes.where("n > 1").groupBy("part", F.shiftright("at", RUN_BITS).alias("up"))
                .agg(F.shiftright(F.max("n") + (RUN - 1), RUN_BITS).alias("n"), F.array_join(members, "").alias("run"))
                .select("part", F.col("up").alias("at"), "n", F.unhex("run").alias("run"), F.sha2("run", 256).alias("digest")))
        nodes = kept(runs)
        level = F.lit(len(levels) + 1)
        levels.append(nodes.select(
            F.struct("part", level.alias("level"), "at").alias("me"), _above(level, many).alias("up"),
            F.array(F.struct("part", level.alias("level"), "run")).alias("path")))
        last = last.unionByName(nodes.where("n = 1").select("part", "digest"))
        largest = (largest + RUN - 1) >> RUN_BITS
    return levels, last


def _to_the_root(levels: list[DataFrame], height: int) -> DataFrame:
    """Every run with the whole path from it to the root."""
    runs = levels[0]
    for more in levels[1:]:
        runs = runs.unionByName(more)
    distance = 1
    while distance < height:
        # Only runs so far up can be pointed at.
        far = runs.where((F.col("me.level") > distance) | (F.col("me.part") == TOP)).select(
            F.col("me").alias("to"), F.col("up").alias("on"), F.col("path").alias("more"))
        runs = kept(runs.join(far, runs["up"] == far["to"], "left").select(
            "me", F.col("on").alias("up"), F.concat("path", F.coalesce("more", F.array())).alias("path")))
        distance *= 2
    return runs


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (of the group), ``root`` and ``proof``.

    ``rows`` has the leaf's digest, in lower-case hex; keep it narrow, as all
    its columns are sorted.  ``proof`` lists the runs from the leaf to the
    root, each as the digests ``before`` and ``after`` the node on the way; see
    ``folded``.  Groups are ordered bytewise, and a null group, as a null
    order value, comes first.  Rows of one order value follow their digests.
    Columns named like the three new ones are replaced.  No rows give no rows.
    """
    own = F.struct(*(c for c in rows.columns if c not in ("subroot", "root", "proof"))).alias("row")
    leaves = kept(rows.select(own, F.col(group).alias("name"), F.col(order).alias("order"), F.col(leaf).alias("digest")))
    lined = numbered(leaves, "name", "order", "digest")
    groups = numbered(lined.groupBy("name").agg(F.min("place").alias("first"), F.count("*").alias("n")), "name").select(
        F.col("name").alias("of"), "first", "n", F.col("place").alias("part"))
    largest, count = (x or 0 for x in groups.agg(F.max("n"), F.count("*")).first())
    nodes = kept(lined.join(groups, lined.name.eqNullSafe(groups.of)).select(
        "row", "part", (F.col("place") - F.col("first")).alias("at"), "n", "digest"))
    levels, subroots = _tree(nodes, largest, count > 1)
    over, root = _tree(subroots.select(F.lit(TOP).cast("long").alias("part"), F.col("part").alias("at"),
                                       F.lit(count).alias("n"), "digest"), count, False)
    top = root.first()
    found = nodes.join(subroots.select("part", F.col("digest").alias("subroot")), "part")
    if levels or over:
        paths = _to_the_root(levels + over, len(levels) + len(over)).where("me.level = 1").select("me", "path")
        found = found.withColumn("up", _above(F.lit(0), count > 1)).join(paths, F.col("up") == F.col("me"), "left")
    else:
        found = found.withColumn("path", F.lit(None).cast("array<struct<part:long,level:int,run:binary>>"))

    def beside(run: Column) -> Column:
        place = F.when(run["part"] == TOP, F.col("part")).otherwise(F.col("at"))
        place = F.call_function("shiftright", place, (run["level"] - 1) * RUN_BITS).cast("int") % RUN
        digests = F.lower(F.hex(run["run"]))
        return F.struct(F.substr(digests, F.lit(1), place * 64).alias("before"),
                        F.substr(digests, place * 64 + 65).alias("after"))

    proof = F.transform(F.coalesce("path", F.array()), beside)
    return found.select("row.*", "subroot", F.lit(top and top["digest"]).alias("root"), proof.alias("proof"))
