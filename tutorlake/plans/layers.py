"""The learning model's derived tables over one lake, each built once and
stored, so that every job downstream reads a written table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.plans import evidence, features, gold, marts, taxonomy
from tutorlake.plans.lake import Lake
from tutorlake.plans.silver import SilverTables, tables


def layers(lake: Lake) -> "Layers":
    value = lake.value("layers", lambda: Layers(lake))
    assert isinstance(value, Layers)
    return value


class Layers:
    def __init__(self, lake: Lake):
        self.lake = lake
        self.silver: SilverTables = tables(lake)

    def _t(self, name: str, build, **derived) -> DataFrame:
        return self.lake.table(name, build, **derived)

    # -- taxonomy and evidence --------------------------------------------
    def validations(self) -> DataFrame:
        return self.insight_validations().drop("event_id", "extraction_confidence")

    def insight_validations(self) -> DataFrame:
        """Validations with what later tables need of their insights.

        Only the match of each distinct concept is stored; it is looked up where the insights are read.
        """
        insights, references = self.silver.ai_extracted_insights(), self.silver.reference_materials()
        return taxonomy.validate_insights(insights, references, best=self._t(
            "silver/_best_references", lambda: taxonomy.best_references(insights, references)))

    def question_taxonomy(self) -> DataFrame:
        return self._t("silver/question_taxonomy", lambda: taxonomy.question_taxonomy(
            self.silver.question_bank()))

    def classified_concepts(self) -> DataFrame:
        """Not stored: a concept is looked up in the small curated tree where its insight is read."""
        return taxonomy.classify_concepts(self.silver.ai_extracted_insights(), self.question_taxonomy())

    def content_taxonomy(self) -> DataFrame:
        def build() -> DataFrame:
            concepts = taxonomy.concept_nodes(
                self.classified_concepts(), self.validations(), self.silver.reference_materials(), self.question_taxonomy())
            return taxonomy.content_taxonomy(self.question_taxonomy(), concepts)
        return self._t("silver/content_taxonomy", build)

    def attempt_nodes(self) -> DataFrame:
        """Not stored: the node comes from the question, which is looked up where the attempt is read."""
        return evidence.attempt_subtopics(
            self.silver.practice_attempts(), self.silver.question_bank(), self.question_taxonomy())

    def practice_bridge(self) -> DataFrame:
        return self._t("silver/practice_taxonomy", lambda: evidence.practice_bridge(self.attempt_nodes()))

    def practice_evidence(self) -> DataFrame:
        return evidence.practice_evidence(self.attempt_nodes())

    def check_in_evidence(self) -> DataFrame:
        return evidence.check_in_evidence(self.silver.check_in_topics(), self.content_taxonomy())

    def all_evidence(self) -> DataFrame:
        """The six kinds of evidence in the ledger's columns, read from their own tables."""
        s = self.silver
        self.lake.prefetch(self.content_taxonomy, self.attempt_nodes, s.pre_practice_feedback,
                           s.post_practice_feedback, s.check_in_topics)
        self.lake.prefetch(self.practice_bridge, self.validations)
        tax = self.content_taxonomy()
        parts = [
            evidence.conform(evidence.practice_evidence(self.attempt_nodes(), F.col("question_id").alias("_question_id")),
                             "practice_attempts", "attempt_id"),
            evidence.conform(evidence.insight_evidence(s.ai_extracted_insights(), tax),
                             "ai_extracted_insights", "insight_id"),
            evidence.conform(evidence.validation_evidence(self.insight_validations(), tax),
                "validated_learning_insights", "validation_id"),
            evidence.conform(evidence.feedback_evidence(
                s.pre_practice_feedback(), self.practice_bridge(), "pre_feedback",
                "pre_practice_feedback", "confidence_before_score",
                "perceived_understanding_before_score", "expected_difficulty_score", None),
                "pre_practice_feedback", "feedback_id"),
            evidence.conform(evidence.feedback_evidence(
                s.post_practice_feedback(), self.practice_bridge(), "post_feedback",
                "post_practice_feedback", "confidence_after_score",
                "perceived_understanding_after_score", "perceived_difficulty_score",
                "still_confused"), "post_practice_feedback", "feedback_id"),
            evidence.conform(evidence.check_in_evidence(s.check_in_topics(), tax, F.col("topic_id").alias("_topic_id")),
                             "learner_check_in_topics", "feedback_id"),
        ]
        return evidence.ledger(parts)

    def ledger(self) -> DataFrame:
        return self._t("silver/learner_concept_evidence",
                       lambda: self.all_evidence().withColumn("processed_at", F.current_timestamp()), derived=evidence.ledger_ids())

    def evidence_values(self) -> DataFrame:
        """The ledger without the long ids that make up most of it, for all that scores learners."""
        return self._t("silver/_evidence_values", lambda: evidence.values(self.all_evidence()),
                       derived=evidence.value_ids())

    # -- dimensions -------------------------------------------------------
    def dim_learner(self) -> DataFrame:
        def build() -> DataFrame:
            store = self.lake.store
            existing = store.read("gold/dim_learner") if store.exists("gold/dim_learner") else None
            return gold.dim_learner(self.silver.learner_profiles(), existing)
        return self._t("gold/dim_learner", build)

    def dim_topic(self) -> DataFrame:
        return self._t("gold/dim_topic", lambda: gold.dim_topic(self.content_taxonomy()))

    def dim_reference_source(self) -> DataFrame:
        return self._t("gold/dim_reference_source",
                       lambda: gold.dim_reference_source(self.silver.reference_materials()))

    # -- facts ------------------------------------------------------------
    def fact_interaction(self) -> DataFrame:
        return self._t("gold/fact_learning_interaction", lambda: gold.fact_interaction(
            self.silver.learning_events(), self.dim_learner()), derived=gold.interaction_ids())

    def fact_attempt(self) -> DataFrame:
        self.lake.prefetch(self.attempt_nodes, self.dim_learner, self.dim_topic)
        return self._t("gold/fact_practice_attempt", lambda: gold.fact_attempt(
            self.silver.practice_attempts(), self.attempt_nodes(), self.dim_learner(),
            self.dim_topic()), derived=gold.attempt_ids())

    def fact_session(self) -> DataFrame:
        return self._t("gold/fact_learning_session", lambda: gold.fact_session(
            self.fact_interaction(), self.fact_attempt()))

    def fact_feedback(self) -> DataFrame:
        s = self.silver
        return self._t("gold/fact_learning_feedback", lambda: gold.fact_feedback(
            s.pre_practice_feedback(), s.post_practice_feedback(), s.learner_check_in(),
            s.check_in_topics(), self.dim_learner(), self.dim_topic()))

    def fact_validation(self) -> DataFrame:
        return self._t("gold/fact_ai_insight_validation", lambda: gold.fact_validation(
            self.insight_validations(), self.dim_learner(), self.dim_topic(), self.dim_reference_source()),
            derived=gold.validation_ids())

    def concept_state(self) -> DataFrame:
        return self._t("gold/fact_learner_concept_state", lambda: marts.concept_state(
            self.evidence_values(), self.dim_learner(), self.dim_topic()), derived=marts.state_ids())

    def concept_state_history(self) -> DataFrame:
        return self.state_versions().drop("new_repeated_mistakes")

    def state_versions(self) -> DataFrame:
        """The history of concept states, with the repeated mistakes that each version adds."""
        return self._t("gold/learner_concept_state_history", lambda: marts.concept_state_history(
            self.evidence_values(), self.dim_learner(), self.dim_topic()))

    # -- marts and features ---------------------------------------------------
    def illusion(self) -> DataFrame:
        return self._t("gold/agg_illusion_of_learning", lambda: marts.illusion(
            self.fact_attempt(), self.fact_feedback()))

    def learner_overview(self) -> DataFrame:
        return self._t("gold/agg_learner_overview_daily", lambda: marts.learner_overview(
            self.fact_interaction(), self.fact_attempt(), self.concept_state(), self.fact_validation(),
            self.fact_feedback()))

    def concept_weakness(self) -> DataFrame:
        return self._t("gold/agg_concept_weakness_daily", lambda: marts.concept_weakness(
            self.fact_attempt(), self.fact_feedback(), self.concept_state()))

    def learning_progress(self) -> DataFrame:
        return self._t("gold/agg_learning_progress_daily", lambda: marts.learning_progress(
            self.fact_attempt(), self.fact_feedback(), self.concept_state()))

    def anchors(self) -> DataFrame:
        return self._t("gold/practice_anchors", lambda: features.anchors(self.fact_attempt()))

    def trailing(self) -> DataFrame:
        return self._t("gold/features/trailing_practice", lambda: features.trailing_practice(
            self.anchors(), self.fact_attempt()))

    def prior_confidence(self) -> DataFrame:
        return self._t("gold/features/prior_session_confidence",
                       lambda: features.prior_session_confidence(self.anchors(), self.fact_feedback()))

    def past_outcomes(self) -> DataFrame:
        return self._t("gold/features/past_outcomes_other_sessions",
                       lambda: features.past_outcomes_other_sessions(self.anchors(), self.fact_feedback()))

    def past_validations(self) -> DataFrame:
        return self._t("gold/features/past_validations", lambda: features.past_validations(
            self.anchors(), self.fact_validation()))

    def training_features(self) -> DataFrame:
        return self._t("gold/training_features", lambda: features.assemble(self.anchors(), [
            self.trailing(), self.prior_confidence(), self.past_outcomes(), self.past_validations()]))

    def ml_features(self) -> DataFrame:
        def build() -> DataFrame:
            self.lake.prefetch(self.fact_feedback, self.fact_validation, self.state_versions)
            self.lake.prefetch(self.trailing, self.prior_confidence, self.past_outcomes,
                               self.past_validations, self.illusion)
            a = self.anchors()
            base = features.assemble(a, [
                self.trailing(), self.prior_confidence(), self.past_outcomes(),
                self.past_validations(), features.state_as_of(a, self.state_versions()),
                features.past_illusion(a, self.illusion(), features.gap_known(
                    self.fact_attempt(), self.fact_feedback()))])
            filled = {
                "illusion_gap_score": F.col("past_illusion_gap_avg"),
                "topic_confidence_avg": F.col("confidence_before_avg"),
                **{c: F.lit(None).cast("double") for c in features.UNFILLED_FEATURES}}
            return base.select(*features.ANCHOR_KEY, "anchor_time", *[
                filled.get(c, F.col(c)).alias(c) for c in features.ML_FEATURES])
        return self._t("gold/ml_difficulty_features", build)

    def labels(self) -> DataFrame:
        return features.labels(self.anchors())
