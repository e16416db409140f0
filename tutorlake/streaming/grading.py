"""Practice submissions graded as they arrive, next to the fixed question bank.

Of the messages of one event the earliest counts.  Each micro-batch appends the
graded answers of messages that come before the stored ones, and sets every
other message of an event aside with the reason.  Both tables carry the
message's place, so that a later batch with an earlier message replaces what
was graded, and a message that comes again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.columns import parse_iso_timestamp
from tutorlake.functions.payload import field, with_payload
from tutorlake.operators.dedup import first_per_key
from tutorlake.plans.silver import PRACTICE, graded_answers
from tutorlake.sources.tables import TableStore
from tutorlake.streaming.events import decoded

ATTEMPTS, REJECTED = "silver/streamed_attempts", "quality/ungraded_messages"
PLACE = ["timestamp", "partition", "offset"]
ANSWER_COLUMNS = ["event_id", "answer_position", "user_id", "session_id", "practice_id", "question_id", "question_version",
                  "attempt_time", "selected_option_letter", "is_correct", "score", "hints_used", "attempt_duration_seconds"]


def judged_messages(records: DataFrame) -> DataFrame:
    """The earliest message of each event, and every message without one, with the reason if it can't be graded."""
    text = F.col("value").cast("string")
    rows = with_payload(decoded(records).select(
        "_v.event_id", "_v.user_id", "_v.session_id", F.lower(F.trim("_v.event_type")).alias("event_type"),
        parse_iso_timestamp("_v.event_time").alias("event_time"), text.alias("raw_payload"), F.col("_v").isNotNull().alias("is_object"),
        "topic", *PLACE), "learning_events")
    reason = (F.when(~F.col("is_object"), "no JSON object").when(F.col("event_id").isNull(), "no event id")
              .when(~F.coalesce(F.col("event_type") == PRACTICE, F.lit(False)), "other event type")
              .when(~F.col("payload_valid"), "invalid body")
              .when(F.coalesce(F.size(field("answers")), F.lit(0)) <= 0, "no answers"))
    rows = rows.withColumn("reason", reason)
    return first_per_key(rows.where("event_id is not null"), ["event_id"], [F.col(c) for c in PLACE]).unionByName(
        rows.where("event_id is null"))


def _fresh(store: TableStore, rows: DataFrame) -> DataFrame:
    """Messages that are not stored yet and come before the stored ones of their event."""
    place = F.struct(*PLACE)
    for table in (ATTEMPTS, REJECTED):
        if store.exists(table):
            held = store.read(table).select("event_id", "topic", place.alias("held"))
            first = held.where("event_id is not null").groupBy("event_id").agg(F.min("held").alias("held"))
            rows = rows.join(first, "event_id", "left").where(F.col("held").isNull() | (place < F.col("held"))).drop("held")
            nameless = held.where("event_id is null").select("topic", "held.*").distinct()
            rows = rows.join(nameless, ["topic", *PLACE], "left_anti")
    return rows


def grading_sink(store: TableStore, questions: DataFrame):
    """foreachBatch sink: answers to the attempt table, the other messages to the table of ungraded ones."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = _fresh(store, judged_messages(batch)).persist()
        try:
            answers = graded_answers(rows.where("reason is null"), questions, "topic", *PLACE).select(
                "event_id", (F.col("_pos") + 1).alias("answer_position"), F.col("event_time").alias("attempt_time"),
                *(c for c in ANSWER_COLUMNS if c not in ("event_id", "answer_position", "attempt_time")), "topic", *PLACE)
            rejected = rows.where("reason is not null").select("event_id", "raw_payload", "reason", "topic", *PLACE)
            for table, part in ((ATTEMPTS, answers), (REJECTED, rejected)):
                if not part.isEmpty():
                    store.append(table, part)
        finally:
            rows.unpersist()
    return sink


def streamed_answers(store: TableStore) -> DataFrame:
    """The graded answers of each event's earliest message, each once."""
    place = F.struct(*PLACE).alias("place")
    if not store.exists(ATTEMPTS):
        kinds = {"answer_position": "int", "question_version": "int", "attempt_time": "timestamp", "is_correct": "boolean",
                 "score": "double", "hints_used": "int", "attempt_duration_seconds": "int"}
        return store.spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in ANSWER_COLUMNS))
    answers = store.read(ATTEMPTS)
    messages = answers.select("event_id", place)
    if store.exists(REJECTED):
        messages = messages.unionByName(store.read(REJECTED).where("event_id is not null").select("event_id", place))
    first = messages.groupBy("event_id").agg(F.min("place").alias("first"))
    # A batch that was run twice after a failure may have appended the same answers twice.
    return (answers.join(first, "event_id").where(F.struct(*PLACE) == F.col("first"))
            .dropDuplicates(["event_id", "answer_position"]).select(*ANSWER_COLUMNS))
