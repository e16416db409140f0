"""Jobs over live and batch events together: one event table for all sources, and practice graded from it.

Each takes a session and the folder of raw feeds, like those in ``jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.plans import bronze, evidence, marts
from tutorlake.plans.lake import Lake, lake_for
from tutorlake.plans.layers import layers
from tutorlake.plans.silver import practice_attempts, tables
from tutorlake.sources.feeds import feed_path
from tutorlake.streaming import grading, shared
from tutorlake.streaming.events import drain, stream_source

TOPICS = ("stream_messages", "practice_messages")


def _topic(lake: Lake, feed: str) -> DataFrame:
    return stream_source(lake.spark, feed_path(lake.data_dir, feed) + "*")


def _all_events(lake: Lake) -> DataFrame:
    """The shared event table after the batch feed and both topics are merged into it."""
    def run() -> bool:
        shared.merge(lake.store, shared.batch_rows(bronze.landed(lake, "learning_events")))
        for feed in TOPICS:
            drain(_topic(lake, feed), shared.topic_sink(lake.store), lake.store.path(f"_streams/all_events_{feed}"), f"all_{feed}")
        return True
    lake.value("stream:all", run)
    return shared.merged_events(lake.store)


def bronze_events_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the batch feed and both topics once; batch rows win over messages."""
    return _all_events(lake_for(spark, data_dir)).drop("streamed")


def grade_streamed_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of practice submissions graded as their messages arrive; ungraded messages are set aside."""
    lake = lake_for(spark, data_dir)

    def run() -> bool:
        drain(_topic(lake, "practice_messages"), grading.grading_sink(lake.store, tables(lake).question_bank()),
              lake.store.path("_streams/grade_practice"), "grade_practice")
        return True
    lake.value("stream:grade", run)
    return grading.streamed_answers(lake.store)


def topic_practice_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice per learner and subtopic over batch and live events, with the newest week's mean score."""
    lake = lake_for(spark, data_dir)

    def attempts() -> DataFrame:
        events, questions = _all_events(lake), tables(lake).question_bank()
        graded = practice_attempts(events.drop("streamed"), questions)
        return evidence.attempt_subtopics(graded, questions, layers(lake).question_taxonomy()).join(
            events.select("event_id", "streamed"), "event_id")
    return marts.topic_practice(lake.table("silver/all_attempt_subtopics", attempts))
