"""One data source's layers, built once per session and shared by all jobs.

A ``Lake`` binds a raw-feed folder to a table root in the session's shared
storage folder.  Each layer table is built on first use, written (which cuts
lineage and survives executor loss) and then served as a fresh scan, so a
later job reuses it instead of recomputing the chain beneath it.

Results follow the raw files.  When files are added, every table is built anew
on its next use, on top of what has landed.  When files that were read before
are changed or gone, the tables start from nothing in a new root, so that no
row stays that the files do not hold.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession

from tutorlake import __version__
from tutorlake.session import apply_defaults, checkpoint_dir
from tutorlake.sources.feeds import read_feed, read_stream_records
from tutorlake.sources.tables import TableStore

_LAKES: dict[tuple[str, str], "Lake"] = {}
_LAKES_LOCK = threading.Lock()
FILES = "_raw_files"


def default_root(spark: SparkSession, data_dir: str) -> str:
    """Table root for a data folder: under the shared folder, one per source."""
    source = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    leaf = os.path.basename(source.rstrip("/")) or "data"
    return f"{checkpoint_dir(spark)}/tutorlake-{__version__}/{leaf}-{tag}"


class Lake:
    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        apply_defaults(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.store = TableStore(spark, root or default_root(spark, data_dir))
        self.files: dict[str, tuple[int, int]] = {}
        self._memo: dict[str, object] = {}
        # One lock per table: a table is never built twice, while independent
        # tables may be built at the same time from several threads.
        self._locks: dict[str, threading.RLock] = {}
        self._locks_guard = threading.Lock()

    # -- raw inputs -----------------------------------------------------
    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, feed)

    def stream_records(self) -> DataFrame:
        return read_stream_records(self.spark, self.data_dir)

    # -- memoised layer tables ------------------------------------------
    def table(self, name: str, build: Callable[[], DataFrame], derived: dict[str, Column] | None = None) -> DataFrame:
        """Full-refresh ``name`` from ``build`` once; later calls reuse the table.

        ``derived`` columns follow from the others (in this order), so they are
        not stored but computed where they are read: ids made by hashing cannot
        be compressed and would be most of a table.  Columns named ``_...`` are
        then stored only to derive them, and are not part of the result.
        """
        with self._lock_for(name):
            if name not in self._memo:
                rows = build()
                table = self.store.overwrite(name, rows.drop(*derived or ()))
                if derived:
                    for column, value in derived.items():
                        table = table.withColumn(column, value)
                    table = table.select(*[c for c in rows.columns if not c.startswith("_")])
                self._memo[name] = table
        table = self._memo[name]
        assert isinstance(table, DataFrame)
        return table

    def value(self, name: str, build: Callable[[], object]) -> object:
        """Memoise a non-table result (a model version, a stream run)."""
        with self._lock_for(name):
            if name not in self._memo:
                self._memo[name] = build()
            return self._memo[name]

    def _lock_for(self, name: str) -> threading.RLock:
        with self._locks_guard:
            return self._locks.setdefault(name, threading.RLock())

    def prefetch(self, *builders: Callable[[], object]) -> None:
        """Build independent tables concurrently: each is one Spark job, and
        running them side by side keeps executors busy through stage tails."""
        if len(builders) < 2:
            for build in builders:
                build()
            return
        with ThreadPoolExecutor(max_workers=min(4, len(builders))) as pool:
            for future in [pool.submit(build) for build in builders]:
                future.result()


def raw_files(spark: SparkSession, data_dir: str) -> dict[str, tuple[int, int]]:
    """Size and time of change of every data file below the raw feeds' folder."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    found = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(base, True)
    files = {}
    while found.hasNext():
        status = found.next()
        if status.getPath().getName()[0] not in "._":
            files[status.getPath().toString()] = (status.getLen(), status.getModificationTime())
    return files


def _root_for(spark: SparkSession, data_dir: str, files: dict[str, tuple[int, int]]) -> str:
    """The newest table root, if all files it was built from are unchanged, or else the next one."""
    base, number = default_root(spark, data_dir), 1
    rows = [(path, *what) for path, what in files.items()]
    while True:
        store = TableStore(spark, f"{base}/{number}")
        known = {r["path"]: (r["size"], r["changed"]) for r in store.read(FILES).collect()} if store.exists(FILES) else {}
        if all(files.get(path) == what for path, what in known.items()):
            if known != files:
                store.overwrite(FILES, spark.createDataFrame(rows, "path string, size long, changed long").coalesce(1))
            return store.root
        number += 1


def lake_for(spark: SparkSession, data_dir: str) -> Lake:
    """The shared ``Lake`` of this session and data folder, as the raw files are now."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _LAKES_LOCK:
        files = raw_files(spark, data_dir)
        lake = _LAKES.get(key)
        if lake is None or lake.spark is not spark or lake.files != files:
            lake = Lake(spark, data_dir, _root_for(spark, data_dir, files))
            lake.files = files
            _LAKES[key] = lake
        return lake
