"""Declared schemas: raw feeds, the JSON bodies inside them, and stream records.

Every read names its schema, so nothing is inferred (inference costs a
full scan and drifts with dirty data).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, TS, BIN = (T.StringType(), T.IntegerType(), T.LongType(),
                       T.BooleanType(), T.TimestampType(), T.BinaryType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds: envelope columns plus the JSON body as text.
RAW_FEEDS: dict[str, T.StructType] = {
    "learner_profiles": struct(
        ("user_id", S), ("profile_updated_at", TS), ("ingestion_time", TS),
        ("source_system", S), ("raw_payload", S)),
    "question_bank": struct(
        ("question_id", S), ("question_version", I), ("source_system", S),
        ("created_at", TS), ("ingestion_time", TS), ("raw_payload", S)),
    "reference_materials": struct(
        ("reference_id", S), ("batch_id", S), ("source_type", S), ("source_name", S),
        ("file_name", S), ("import_time", TS), ("ingestion_time", TS), ("raw_payload", S)),
    "learning_events": struct(
        ("event_id", S), ("user_id", S), ("session_id", S), ("event_type", S),
        ("event_time", TS), ("ingestion_time", TS), ("source_system", S), ("raw_payload", S)),
    "learning_feedback": struct(
        ("feedback_id", S), ("user_id", S), ("session_id", S), ("practice_id", S),
        ("feedback_stage", S), ("feedback_time", TS), ("ingestion_time", TS), ("raw_payload", S)),
}

# Grain (merge key) of each raw feed.
FEED_KEYS: dict[str, list[str]] = {
    "learner_profiles": ["user_id", "profile_updated_at"],
    "question_bank": ["question_id", "question_version"],
    "reference_materials": ["reference_id"],
    "learning_events": ["event_id"],
    "learning_feedback": ["feedback_id"],
}

# Business time of each feed (what ingestion is compared against).
FEED_BUSINESS_TIME: dict[str, str] = {
    "learner_profiles": "profile_updated_at",
    "question_bank": "created_at",
    "reference_materials": "import_time",
    "learning_events": "event_time",
    "learning_feedback": "feedback_time",
}

ANSWER_ITEM = struct(
    ("question_id", S), ("question_version", I), ("selected_option_letter", S),
    ("hints_used", I), ("attempt_duration_seconds", I))

TOPIC_FEEDBACK_ITEM = struct(
    ("topic_id", S), ("perceived_understanding_score", I), ("confidence_score", I),
    ("still_confused", B))

# Typed fields of each feed's JSON body.  Text fields accept any JSON value;
# the event body is the union of the AI-interaction and practice shapes.
PAYLOADS: dict[str, T.StructType] = {
    "learner_profiles": struct(
        ("registration_date", S), ("preferred_language", S),
        ("declared_background_level", S), ("learning_goal", S), ("main_domain", S)),
    "question_bank": struct(
        ("question_text", S), ("question_type", S), ("domain", S), ("topic", S),
        ("subtopic", S), ("difficulty_level", I), ("option_a_text", S),
        ("option_b_text", S), ("option_c_text", S), ("option_d_text", S),
        ("correct_option_letter", S), ("created_by", S), ("generation_model", S),
        ("validation_status", S), ("is_active", B), ("content_hash", S)),
    "reference_materials": struct(
        ("title", S), ("domain", S), ("topic", S), ("subtopic", S), ("page_number", I),
        ("section_name", S), ("content_text", S), ("author_or_owner", S),
        ("reliability_level", S)),
    "learning_events": struct(
        ("conversation_id", S), ("user_prompt", S), ("assistant_answer", S),
        ("conversation_summary", S), ("learner_intent", S), ("processing_model", S),
        ("possible_confusion", B), ("important_points", T.ArrayType(S)),
        ("detected_concepts", T.ArrayType(S)), ("difficulty_indicators", T.ArrayType(S)),
        ("practice_id", S), ("topic_id", S), ("started_at", S), ("submitted_at", S),
        ("completion_status", S), ("answers", T.ArrayType(ANSWER_ITEM))),
    "learning_feedback": struct(
        ("confidence_before_score", I), ("perceived_understanding_before_score", I),
        ("expected_difficulty_score", I), ("free_text_before", S),
        ("confidence_after_score", I), ("perceived_understanding_after_score", I),
        ("perceived_difficulty_score", I), ("still_confused", B), ("free_text_after", S),
        ("overall_confidence_score", I), ("overall_motivation_score", I),
        ("overall_stress_score", I), ("free_text", S),
        ("topics_feedback", T.ArrayType(TOPIC_FEEDBACK_ITEM))),
}

# Array-of-object fields: every element must be a JSON object.
PAYLOAD_OBJECT_LISTS: dict[str, list[str]] = {
    "learning_events": ["answers"],
    "learning_feedback": ["topics_feedback"],
}

# Predictions of earlier model versions, by learner and subtopic node.
PREDICTIONS = struct(
    ("user_id", S), ("taxonomy_id", S), ("session_id", S), ("struggle_label", T.DoubleType()), ("prediction", T.DoubleType()),
    ("struggle_probability", T.DoubleType()), ("model_version", S), ("prediction_created_at", TS))

# Kafka record shape of the learning-events topic.
STREAM_RECORD = struct(
    ("key", BIN), ("value", BIN), ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", TS), ("timestampType", I))

# Flat body of a streamed event; every field is read as text so that a
# wrongly typed field never hides the event id.
STREAM_VALUE = struct(
    ("event_id", S), ("user_id", S), ("session_id", S), ("event_type", S),
    ("topic_id", S), ("question_id", S), ("event_time", S), ("produced_at", S),
    ("attempt_number", S), ("hints_used", S), ("attempt_duration_seconds", S),
    ("is_correct", S), ("score", S))
