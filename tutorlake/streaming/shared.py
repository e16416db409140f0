"""One Bronze event table for the batch feed and all event topics.

Every source merges into the same stored table.  A row carries the place of
its record on the topic, none for batch rows, and places have an order: batch
first, then the earliest record.  A merge adds only rows that come before the
one that the table holds for their event, and readers take the first one.  So
the sources can be loaded in any order, again and after any stop, and the table
reads the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.columns import parse_iso_timestamp
from tutorlake.operators.dedup import first_per_key
from tutorlake.sources.tables import TableStore
from tutorlake.streaming.events import BRONZE_EVENT_COLUMNS, decoded, source_for

TABLE = "bronze/all_learning_events"
PLACE = ["timestamp", "topic", "partition", "offset"]


def _order() -> list[Column]:
    return [F.col("streamed"), *(c for name in PLACE for c in (F.col(name).isNull(), F.col(name)))]


def _place() -> Column:
    return F.struct(*(c.alias(f"p{i}") for i, c in enumerate(_order())))


def chosen_messages(records: DataFrame) -> DataFrame:
    """Decodable records with an event id, the earliest of each event."""
    return first_per_key(decoded(records).where("_v.event_id is not null").select(
        "_v.event_id", "_v.user_id", "_v.session_id", "_v.event_type", parse_iso_timestamp("_v.event_time").alias("event_time"),
        F.current_timestamp().alias("ingestion_time"), source_for(F.col("_v.event_type")).alias("source_system"),
        F.col("_text").alias("raw_payload"), F.lit(True).alias("streamed"), *PLACE), ["event_id"], _order())


def batch_rows(landed: DataFrame) -> DataFrame:
    """Landed batch events in the shape of the shared table."""
    kinds = {"timestamp": "timestamp", "topic": "string", "partition": "int", "offset": "long"}
    return landed.select(*BRONZE_EVENT_COLUMNS, F.lit(False).alias("streamed"),
                         *(F.lit(None).cast(kinds[c]).alias(c) for c in PLACE))


def merge(store: TableStore, rows: DataFrame, table: str = TABLE) -> None:
    """Add the rows (one for each event) that come before those in the table."""
    rows = rows.persist()
    try:
        if store.exists(table):
            # Only ids and places are read of the table, and only those of this batch are grouped.
            held = (store.read(table).select("event_id", _place().alias("held"))
                    .join(rows.select("event_id"), "event_id", "left_semi").groupBy("event_id").agg(F.min("held").alias("held")))
            fresh = rows.join(held, "event_id", "left").where(F.col("held").isNull() | (_place() < F.col("held"))).drop("held")
        else:
            fresh = rows
        if not fresh.isEmpty():
            store.append(table, fresh)
    finally:
        rows.unpersist()


def merged_events(store: TableStore, table: str = TABLE) -> DataFrame:
    """Every event of the shared table once, with whether it came over a topic (``streamed``)."""
    return first_per_key(store.read(table), ["event_id"], _order()).select(*BRONZE_EVENT_COLUMNS, "streamed")


def topic_sink(store: TableStore, table: str = TABLE):
    """foreachBatch sink that merges a topic's records into the shared table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge(store, chosen_messages(batch), table)
    return sink
