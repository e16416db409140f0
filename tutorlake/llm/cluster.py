"""What the operators need from the cluster: their own code on the workers, and checkpoints."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.session import checkpoint_dir

PACKAGE = Path(__file__).resolve().parents[1]
_supplied: dict[str, tempfile.TemporaryDirectory] = {}


def with_code(spark: SparkSession) -> SparkSession:
    """Send this package to the workers, once for each Spark application.

    Functions that run in Python workers import it there, wherever the driver
    was started.
    """
    context = spark.sparkContext
    if context.applicationId not in _supplied:
        folder = tempfile.TemporaryDirectory()  # goes when the driver ends
        context.addPyFile(shutil.make_archive(f"{folder.name}/{PACKAGE.name}-code", "zip",
                                              PACKAGE.parent, PACKAGE.name))
        _supplied[context.applicationId] = folder
    return spark


def kept(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    The shuffle before the checkpoint holds the result, so that writing the
    files does not compute it again.
    """
    checkpoint_dir(df.sparkSession)
    return (df.repartition(*keys) if keys else df).checkpoint()


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the whole order, from 0; nulls come first, equal rows in any order.

    Sorted ranges are kept as they lie, so that a row's place follows from its
    place in the range and the sizes of the earlier ranges, one number each.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c).asc_nulls_first() for c in order]
    lined = kept(rows.repartitionByRange(parts, *by).sortWithinPartitions(*by)).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("line"))
    sizes = dict(map(tuple, lined.groupBy("range").agg(F.count("*")).collect()))
    # The line number has the range's own number above its lowest 33 bits.
    shifts = [sum(sizes.get(r, 0) for r in range(n)) - (n << 33) for n in range(max(sizes, default=0) + 1)]
    place = F.col("line") + F.get(F.lit(np.array(shifts, np.int64)), "range")
    return lined.withColumn("place", place).drop("range", "line")
