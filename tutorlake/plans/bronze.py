"""Bronze: idempotent landing of the raw feeds, their rules and quarantine,
and profiling reports over the raw rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.columns import epoch_seconds, is_blank, iso_utc_micros, row_fingerprint
from tutorlake.functions.payload import field, with_payload
from tutorlake.operators.dedup import landed_first, repeated_key_flag
from tutorlake.operators.quality import (Rule, distinct_copies, evaluate_rules, passing_rows,
                                         quarantine_rows, record_id_expr)
from tutorlake.plans.lake import Lake
from tutorlake.schemas import FEED_BUSINESS_TIME, FEED_KEYS, RAW_FEEDS

FEEDS = list(RAW_FEEDS)
FAIL, WARNING = "FAIL", "WARNING"
LEARNER_FEEDS = ("learning_events", "learning_feedback")

# Allowed values of the Bronze rules.
EVENT_TYPES = ["ai_learning_interaction", "practice_submitted"]
FEEDBACK_STAGES = ["before_practice", "after_practice", "general_check_in"]
ANSWER_LETTERS = ["A", "B", "C", "D"]
FEEDBACK_SCORE_FIELDS = [
    "confidence_before_score", "confidence_after_score", "expected_difficulty_score",
    "perceived_difficulty_score", "overall_confidence_score", "overall_motivation_score",
    "overall_stress_score"]


# -- landing ------------------------------------------------------------
def landing_batch(raw: DataFrame, feed: str) -> DataFrame:
    """One first-landed row per non-NULL key of a raw batch."""
    return landed_first(raw, FEED_KEYS[feed])


def landed(lake: Lake, feed: str) -> DataFrame:
    """Insert-only merge of the whole raw feed into its Bronze table (once per session)."""
    def land() -> DataFrame:
        return lake.store.insert_only(f"bronze/{feed}", landing_batch(lake.raw(feed), feed),
                                      FEED_KEYS[feed])
    table = lake.value(f"landed:{feed}", land)
    assert isinstance(table, DataFrame)
    return table


# -- rules ----------------------------------------------------------------
def _common_rules(feed: str, business_time: str) -> list[Rule]:
    key = FEED_KEYS[feed]
    return [
        Rule("payload_not_blank", FAIL, is_blank("raw_payload"), "payload is NULL or blank"),
        Rule("payload_parses", FAIL, ~is_blank("raw_payload") & ~F.col("payload_valid"),
             "payload is not a valid JSON body"),
        Rule(f"{key[0] if feed in LEARNER_FEEDS else 'key'}_unique", FAIL, F.col("_repeated"),
             "key delivered more than once"),
        Rule(f"ingestion_not_before_{_business_word(business_time)}", FAIL,
             F.col("ingestion_time") < F.col(business_time), "ingested before it happened"),
    ]


def _business_word(column: str) -> str:
    return {"event_time": "event", "feedback_time": "feedback"}.get(column, "business")


def _required(name: str, severity: str, good: Column, description: str) -> Rule:
    """A rule that a row keeps only if ``good`` is known to hold: NULLs and invalid bodies fail."""
    return Rule(name, severity, ~F.coalesce(good, F.lit(False)), description)


def _not_null(columns: list[str]) -> list[Rule]:
    return [Rule(f"not_null_{c}", FAIL, F.col(c).isNull(), f"{c} is NULL") for c in columns]


def bronze_rules(feed: str) -> list[Rule]:
    """The Bronze rule list of a feed (68 rules over the five feeds)."""
    rules = _common_rules(feed, FEED_BUSINESS_TIME[feed])
    if feed == "learner_profiles":
        rules += _not_null(["user_id", "profile_updated_at", "ingestion_time", "source_system"])
    elif feed == "question_bank":
        rules += _not_null(["question_id", "question_version", "source_system", "created_at",
                            "ingestion_time"])
        rules += [
            _required("version_positive", FAIL, F.col("question_version") > 0, "version is not > 0"),
            _required("letter_allowed", FAIL, field("correct_option_letter").isin(*ANSWER_LETTERS),
                      "correct letter is not one of A-D"),
            _required("text_present", FAIL, ~is_blank(field("question_text")), "question text is missing"),
            _required("options_present", FAIL, reduce(Column.__and__, [
                field(f"option_{x}_text").isNotNull() for x in "abcd"]), "an answer option is missing"),
            _required("difficulty_allowed", WARNING, field("difficulty_level").between(1, 5), "difficulty is not 1-5"),
        ]
    elif feed == "reference_materials":
        rules += _not_null(["reference_id", "batch_id", "source_type", "source_name",
                            "file_name", "import_time", "ingestion_time"])
        rules += [
            _required("content_present", WARNING, ~is_blank(field("content_text")), "content is missing"),
            _required("title_present", WARNING, ~is_blank(field("title")), "title is missing"),
        ]
    elif feed == "learning_feedback":
        rules += _not_null(["feedback_id", "user_id", "session_id", "feedback_stage",
                            "feedback_time", "ingestion_time"])
        stage = F.col("feedback_stage")
        rules += [
            Rule("stage_allowed", FAIL, ~stage.isin(*FEEDBACK_STAGES), "unknown feedback stage"),
            Rule("practice_id_required", WARNING,
                 stage.isin("before_practice", "after_practice") & F.col("practice_id").isNull(),
                 "practice report without practice_id"),
            Rule("check_in_without_practice", WARNING,
                 (stage == "general_check_in") & F.col("practice_id").isNotNull(),
                 "check-in carries a practice_id"),
        ]
        rules += [Rule(f"range_{f}", WARNING,
                       field(f).isNotNull() & ((field(f) < 1) | (field(f) > 10)),
                       f"{f} outside 1-10") for f in FEEDBACK_SCORE_FIELDS]
    elif feed == "learning_events":
        rules += _not_null(["event_id", "user_id", "session_id", "event_type", "event_time",
                            "ingestion_time", "source_system"])
        etype, source = F.col("event_type"), F.col("source_system")
        rules += [
            Rule("event_type_allowed", FAIL, ~etype.isin(*EVENT_TYPES), "unknown event type"),
            Rule("source_matches_type", WARNING,
                 ((etype == "practice_submitted") & (source != "practice_app"))
                 | ((etype == "ai_learning_interaction") & (source != "chat")),
                 "source system does not fit the event type"),
        ]
    return rules


def rule_input(df: DataFrame, feed: str) -> DataFrame:
    """Landed rows with the parsed body, validity and repeated-key flag."""
    return repeated_key_flag(with_payload(df, feed), FEED_KEYS[feed], "_repeated")


def parsed(lake: Lake, feed: str) -> DataFrame:
    """Landed rows with their parsed body; the two large feeds reuse the stored parse."""
    from tutorlake.plans.silver import tables
    if feed == "learning_events":
        return tables(lake).parsed_events()
    if feed == "learning_feedback":
        return tables(lake).parsed_feedback()
    return with_payload(landed(lake, feed), feed)


def rule_results(lake: Lake, feed: str) -> DataFrame:
    """One result row per Bronze rule of a feed."""
    return evaluate_rules(rule_input(parsed(lake, feed), feed), bronze_rules(feed))


def quarantine_copies(rows: DataFrame, feed: str, detected_at: Column) -> DataFrame:
    """Copies of the failing rows of ``rule_input``, one for each rule that they fail."""
    return quarantine_rows(rows, bronze_rules(feed), feed, record_id_expr(FEED_KEYS[feed]), list(RAW_FEEDS[feed].names),
                           detected_at)


def quarantine_candidates(lake: Lake, feed: str, detected_at: Column) -> DataFrame:
    return distinct_copies(rule_input(parsed(lake, feed), feed), lambda rows: quarantine_copies(rows, feed, detected_at))


def quarantined(lake: Lake, feed: str, detected_at: Column | None = None) -> DataFrame:
    """Insert-only merge of a feed's failing rows into the Bronze quarantine table."""
    def build() -> DataFrame:
        rows = quarantine_candidates(lake, feed, detected_at if detected_at is not None
                                     else F.current_timestamp())
        return lake.store.insert_only(f"quality/bronze_quarantine/{feed}", rows, ["quarantine_id"])
    table = lake.value(f"quarantine:{feed}", build)
    assert isinstance(table, DataFrame)
    return table


def cleared(lake: Lake, feed: str) -> DataFrame:
    """Landed rows that no Bronze rule fails: what downstream layers may read."""
    source = landed(lake, feed)
    return passing_rows(rule_input(parsed(lake, feed), feed), bronze_rules(feed)).select(*source.columns)


# -- raw-feed reports -------------------------------------------------------
def payload_validity(lake: Lake) -> DataFrame:
    parts = []
    for feed in FEEDS:
        df = with_payload(lake.raw(feed), feed)
        blank = F.col("raw_payload").isNotNull() & (F.trim("raw_payload") == "")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("raw_payload").isNull()).alias("null_payloads"),
            F.count_if(blank).alias("blank_payloads"),
            F.count_if(~is_blank("raw_payload") & ~F.col("payload_valid")).alias("invalid_payloads"),
        ).select(F.lit(feed).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def table_profile(lake: Lake) -> DataFrame:
    parts = []
    for feed in FEEDS:
        raw = lake.raw(feed)
        keys = FEED_KEYS[feed]
        key_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        # Whole rows are compared by fingerprint, so only keys and 32-byte hashes shuffle.
        types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
        whole = (raw.select(*keys, row_fingerprint(raw.columns, types).alias("_row"))
                 .groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_copies")))
        per_key = (whole.filter(key_present).groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("_variants")))
        totals = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                         F.count_if(~key_present).alias("null_key_rows"))
        distinct_rows = whole.agg(F.count(F.lit(1)).alias("_distinct_rows"))
        keyed = per_key.agg(F.count(F.lit(1)).alias("distinct_keys"),
                            F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"))
        parts.append(totals.crossJoin(distinct_rows).crossJoin(keyed).select(
            F.lit(feed).alias("table_name"), "total_rows", "null_key_rows", "distinct_keys",
            (F.col("total_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
            "conflicting_keys"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_event_keys(lake: Lake) -> DataFrame:
    raw = lake.raw("learning_events")
    return (raw.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct("raw_payload")
         + F.max(F.col("raw_payload").isNull().cast("int"))).alias("distinct_bodies"),
        F.min("ingestion_time").alias("first_ingestion"),
        F.max("ingestion_time").alias("last_ingestion"))
        .filter(F.col("copies") >= 2)
        .select("event_id", F.col("copies").cast("long"),
                F.col("distinct_bodies").cast("long"), "first_ingestion", "last_ingestion"))


def _record_id_text(feed: str) -> Column:
    parts = []
    for k in FEED_KEYS[feed]:
        c = F.col(k)
        dtype = RAW_FEEDS[feed][k].dataType.simpleString()
        parts.append(iso_utc_micros(c) if dtype == "timestamp" else c.cast("string"))
    return F.concat_ws("||", *parts)


def ingestion_before_business_time(lake: Lake) -> DataFrame:
    parts = []
    for feed in FEEDS:
        business = FEED_BUSINESS_TIME[feed]
        df = landed(lake, feed)
        parts.append(df.filter(F.col("ingestion_time") < F.col(business)).select(
            F.lit(feed).alias("table_name"), _record_id_text(feed).alias("record_id"),
            F.col(business).alias("business_time"), "ingestion_time",
            (epoch_seconds(business) - epoch_seconds("ingestion_time")).cast("long")
            .alias("early_seconds")))
    return reduce(DataFrame.unionByName, parts)


FEEDBACK_TOP_SCORES = [
    "confidence_before_score", "perceived_understanding_before_score",
    "expected_difficulty_score", "confidence_after_score",
    "perceived_understanding_after_score", "perceived_difficulty_score",
    "overall_confidence_score", "overall_motivation_score", "overall_stress_score"]
TOPIC_SCORES = ["perceived_understanding_score", "confidence_score"]


def feedback_score_violations(lake: Lake) -> DataFrame:
    df = parsed(lake, "learning_feedback").filter("payload_valid")
    top = F.array(*[F.struct(F.lit(f).alias("field_name"), F.lit(0).alias("item_position"),
                             field(f).alias("value")) for f in FEEDBACK_TOP_SCORES])
    items = F.flatten(F.transform(
        F.coalesce(field("topics_feedback"), F.array().cast("array<struct<topic_id:string,"
                   "perceived_understanding_score:int,confidence_score:int,still_confused:boolean>>")),
        lambda item, i: F.array(*[F.struct(F.lit(f"topics_feedback.{f}").alias("field_name"),
                                           (i + 1).alias("item_position"),
                                           item.getField(f).alias("value"))
                                  for f in TOPIC_SCORES])))
    scores = df.select("feedback_id", "feedback_stage",
                       F.explode(F.concat(top, items)).alias("_s"))
    return (scores.select("feedback_id", "feedback_stage", "_s.field_name",
                          F.col("_s.item_position").cast("int").alias("item_position"),
                          F.col("_s.value").cast("int").alias("value"))
            .filter(F.col("value").isNotNull() & ((F.col("value") < 1) | (F.col("value") > 10))))
