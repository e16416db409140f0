"""Labelled texts for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(docs: DataFrame, labels: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``limit`` labelled texts, picked by a hash of their key: (key, label columns, text).

    The picked labels are few enough to be sent to every task, so that the
    texts are found in one scan without a shuffle.
    """
    picked = labels.where(F.col(key).isNotNull()).dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(limit)
    return docs.select(key, text).join(F.broadcast(picked), key).select(*picked.columns, text)
