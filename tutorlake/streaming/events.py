"""Event-topic landing with Structured Streaming.

Records are decoded by one stateless projection used for both batch and
stream reads.  Each micro-batch is deduplicated on ``event_id`` (earliest
record first) and adds only records that are earlier than those the table has
for the event; readers take the earliest.  So the table acts as the dedup
state: a redelivered message, a replayed batch or a restart from the
checkpoint adds nothing, and an earlier record wins even if it comes later.
Runs are bounded (``availableNow``): drain what is there, checkpoint offsets,
stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.functions.columns import parse_iso_timestamp, round_half_up
from tutorlake.functions.payload import is_one_object, only_item, parsed_items
from tutorlake.operators.dedup import first_per_key
from tutorlake.operators.keys import dense_index
from tutorlake.plans.lateness import ACCEPTED, delay_seconds, lateness_status
from tutorlake.schemas import STREAM_RECORD, STREAM_VALUE
from tutorlake.sources.tables import TableStore

BRONZE_EVENT_COLUMNS = ["event_id", "user_id", "session_id", "event_type", "event_time",
                        "ingestion_time", "source_system", "raw_payload"]
RECORD_COLUMNS = ["timestamp", "partition", "offset"]
LATE_COLUMNS = ["event_id", "user_id", "event_time", "arrival_time", "delay_minutes", "lateness_status"]


def decoded(records: DataFrame) -> DataFrame:
    """Records with the value text and its parsed body (NULL unless a JSON object)."""
    text = F.col("value").cast("string")
    parsed = parsed_items(text, STREAM_VALUE)
    body = F.when(is_one_object(parsed, text), only_item(parsed))
    return records.withColumn("_text", text).withColumn("_v", body)


def source_for(event_type: Column) -> Column:
    return (F.when(event_type == "practice_submitted", "practice_app")
            .when(event_type == "ai_learning_interaction", "chat").otherwise("kafka"))


def first_copies(records: DataFrame) -> DataFrame:
    """Decodable records with an event id, one per event id: earliest
    (timestamp, partition, offset)."""
    d = decoded(records).filter(F.col("_v.event_id").isNotNull()).select(
        F.col("_v.event_id").alias("event_id"), F.col("_v.user_id").alias("user_id"),
        F.col("_v.session_id").alias("session_id"), F.col("_v.event_type").alias("event_type"),
        parse_iso_timestamp(F.col("_v.event_time")).alias("event_time"),
        F.col("_text").alias("raw_payload"), "timestamp", "partition", "offset")
    return first_per_key(d, ["event_id"], _record_order())


def _record_order() -> list[Column]:
    return [F.col("timestamp").isNull(), F.col("timestamp"), F.col("partition"), F.col("offset")]


def bronze_events(first: DataFrame, ingestion_time: Column) -> DataFrame:
    return first.select("event_id", "user_id", "session_id", "event_type", "event_time",
                        ingestion_time.alias("ingestion_time"),
                        source_for(F.col("event_type")).alias("source_system"), "raw_payload",
                        *RECORD_COLUMNS)


def lineage(records: DataFrame) -> DataFrame:
    """Transport coordinates of every record, with a copy number per event id."""
    d = decoded(records).select(
        F.col("key").cast("string").alias("message_key"), "topic",
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"), F.col("_v.event_id").alias("event_id"),
        F.length("value").cast("int").alias("value_bytes"))
    # Records without an event id get no copy number and are never numbered;
    # copies are numbered range-partitioned, so a redelivery storm of one id is split.
    keyed = dense_index(d.filter(F.col("event_id").isNotNull()),
                        ["kafka_timestamp", "kafka_partition", "kafka_offset"], "copy_number",
                        group_cols=["event_id"])
    unkeyed = d.filter(F.col("event_id").isNull()).withColumn("copy_number", F.lit(None).cast("int"))
    return keyed.unionByName(unkeyed)


def late_split(first: DataFrame, limit_seconds: int = 48 * 3600) -> DataFrame:
    """Classify each chosen record by the delay from event time to its arrival."""
    d = delay_seconds("timestamp", "event_time")
    status = lateness_status("timestamp", "event_time", limit_seconds)
    return first.select(
        "event_id", "user_id", "session_id", "event_type", "event_time", "raw_payload",
        F.col("timestamp").alias("arrival_time"),
        F.when(status.isin(ACCEPTED, "TOO_LATE"), round_half_up(d / 60.0, 2)).alias("delay_minutes"),
        status.alias("lateness_status"), *RECORD_COLUMNS)


# -- sinks ------------------------------------------------------------------


def _earlier_than_held(store: TableStore, tables: list[str], rows: DataFrame) -> DataFrame:
    """Rows whose event is not in the tables yet, or only with later records."""
    place = F.struct(*(c.alias(f"p{i}") for i, c in enumerate(_record_order())))
    for table in tables:
        if store.exists(table):
            held = (store.read(table).select("event_id", place.alias("held"))
                    .groupBy("event_id").agg(F.min("held").alias("held")))
            rows = rows.join(held, "event_id", "left").where(
                F.col("held").isNull() | (place < F.col("held"))).drop("held")
    return rows


def land_batch(store: TableStore, table: str):
    """foreachBatch sink: one row per event, and only records earlier than the table's."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        first = bronze_events(first_copies(batch), F.current_timestamp())
        rows = _earlier_than_held(store, [table], first).persist()
        try:
            if not rows.isEmpty():
                store.append(table, rows)
        finally:
            rows.unpersist()
    return sink


def landed_events(store: TableStore, table: str, records: DataFrame) -> DataFrame:
    """The event table: each event by its earliest record.  ``records`` gives the types of an empty table."""
    schema = bronze_events(first_copies(records), F.current_timestamp()).schema
    return first_per_key(store.read(table, schema), ["event_id"], _record_order()).select(*BRONZE_EVENT_COLUMNS)


def append_batch(store: TableStore, table: str):
    """foreachBatch sink that deduplicates within the batch only, then appends.

    Each batch of a query writes its own folder, so a batch retried after a
    failure rewrites that folder instead of adding a second copy.  A new
    checkpoint is a new query: its batches add copies beside the earlier ones,
    which is this sink's documented behaviour.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = bronze_events(first_copies(batch), F.current_timestamp()).select(
            *BRONZE_EVENT_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
        if rows.isEmpty():
            return
        query = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows.write.mode("overwrite").parquet(f"{store.path(table)}/query-{query}/batch-{batch_id:08d}")
    return sink


def appended(store: TableStore, table: str, schema) -> DataFrame:
    """All batches written by ``append_batch``."""
    spark = store.spark
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store.path(table))
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store.path(table)}/query-*/batch-*")


def split_batch(store: TableStore, accepted_table: str, late_table: str):
    """foreachBatch sink: accepted events to one table, the rest to the late table.

    An event may be in both, by different records; the earliest one counts.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        split = _earlier_than_held(store, [accepted_table, late_table], late_split(first_copies(batch))).persist()
        try:
            is_accepted = F.col("lateness_status") == ACCEPTED
            for table, rows in ((accepted_table, split.where(is_accepted)), (late_table, split.where(~is_accepted))):
                if not rows.isEmpty():
                    store.append(table, rows)
        finally:
            split.unpersist()
    return sink


def split_events(store: TableStore, tables: list[str], records: DataFrame) -> DataFrame:
    """Each event of the tables of ``split_batch``, as its earliest record classifies it."""
    schema = late_split(first_copies(records)).schema
    rows = reduce(DataFrame.unionByName, [store.read(t, schema) for t in tables])
    return first_per_key(rows, ["event_id"], _record_order()).select(*LATE_COLUMNS)


def stream_source(spark: SparkSession, path: str, max_files: int = 1000) -> DataFrame:
    """Records arriving as Parquet files below ``path`` (the Kafka source has the same columns).

    A pattern such as ``feed*`` takes the feed as a folder of files or as a single one.
    """
    return spark.readStream.schema(STREAM_RECORD).option("maxFilesPerTrigger", max_files).parquet(path)


def kafka_source(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The event topic from Kafka, from the earliest offset (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())


def drain(stream: DataFrame, sink, checkpoint_location: str, name: str) -> None:
    """Process everything available now through ``sink``, then stop."""
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).queryName(name).start())
    query.awaitTermination()
