"""Insight validation against the reference library, and the concept tree:
curated domain/topic/subtopic nodes from the question bank, grown with
concept nodes from validated AI insights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.columns import hash_key, norm, round_decimal, trim_spaces
from tutorlake.operators.matching import containment_hits
from tutorlake.operators.sizing import broadcast_if_small, stored_keys
from tutorlake.plans.silver import OTHER_RELIABILITY_WEIGHT, RELIABILITY_WEIGHTS

# Match score parts: needle found in the title, the topic, the content.
TITLE_WEIGHT, TOPIC_WEIGHT, CONTENT_WEIGHT = 0.5, 0.3, 0.2
VALIDATED_AT, WEAK_MATCH_AT = 0.7, 0.3
LEVELS = ["domain", "topic", "subtopic", "concept"]


def matched_references(needles: DataFrame, references: DataFrame) -> DataFrame:
    """(needle, reference_id, _score) of every reference that holds a needle in its title, topic or content."""
    texts = references.select(
        F.col("reference_id").alias("text_id"), F.lower("title").alias("title"),
        F.lower("topic").alias("topic"), F.lower("content_text").alias("content"))
    weights = F.create_map(F.lit("title"), F.lit(TITLE_WEIGHT), F.lit("topic"),
                           F.lit(TOPIC_WEIGHT), F.lit("content"), F.lit(CONTENT_WEIGHT))
    hits = containment_hits(needles, texts, ["title", "topic", "content"])
    return (hits.groupBy("needle", F.col("text_id").alias("reference_id"))
              .agg(F.sum(F.element_at(weights, F.col("field"))).alias("_score")))


def match_score() -> Column:
    return round_decimal(F.col("_score"), 2)


def reliability_score(match: Column) -> Column:
    """Match score and the weight of the reference's ``reliability_level``, in exact decimals."""
    weight = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in RELIABILITY_WEIGHTS.items()
                                    for x in (F.lit(k), F.lit(v))]), F.col("reliability_level")),
        F.lit(OTHER_RELIABILITY_WEIGHT))
    return F.round(match.cast("decimal(10,4)") * F.lit(0.7).cast("decimal(10,4)")
                   + weight.cast("decimal(10,4)") * F.lit(0.3).cast("decimal(10,4)"), 2).cast("double")


def best_references(insights: DataFrame, references: DataFrame) -> DataFrame:
    """The best containment match of every distinct concept (``needle``) among the references, with its score."""
    needles = (insights.select(F.lower("dynamic_concept_name").alias("needle"))
               .filter(F.col("needle").isNotNull()).distinct())
    scored = matched_references(needles, references)
    matched = (scored.groupBy("needle").agg(F.min(F.struct(
        (-F.col("_score")).alias("neg"), F.col("reference_id").alias("reference_id"))).alias("_b"))
        .select("needle", F.col("_b.reference_id").alias("reference_id"),
                (-F.col("_b.neg")).alias("_score")))
    # A needle found nowhere scores 0 against every reference: the lowest id wins.
    lowest = references.agg(F.min("reference_id").alias("_lowest"))
    best = (needles.join(matched, on="needle", how="left").crossJoin(lowest).select(
        "needle", F.coalesce("reference_id", "_lowest").alias("reference_id"),
        F.coalesce("_score", F.lit(0.0)).alias("_score"))
        .filter(F.col("reference_id").isNotNull()))
    ref_info = references.select("reference_id", "title", "reliability_level")
    return best.join(ref_info, on="reference_id", how="left")


def validate_insights(insights: DataFrame, references: DataFrame,
                      validation_time=None, best: DataFrame | None = None) -> DataFrame:
    """Best containment match of each insight's concept among the references.

    Matching runs once per distinct concept, not per insight (see
    ``operators.matching``), and the matches go to the insights; ``best`` holds
    them if they are stored.  The insight's ``event_id`` and
    ``extraction_confidence`` stay with its validation.
    """
    best, few = stored_keys(best_references(insights, references)) if best is None else (broadcast_if_small(best), False)
    joined = (insights.withColumn("needle", F.lower("dynamic_concept_name"))
              .join(F.broadcast(best) if few else best, on="needle", how="inner"))
    status = (F.when(F.col("semantic_match_score") >= VALIDATED_AT, "validated")
              .when(F.col("semantic_match_score") >= WEAK_MATCH_AT, "weak_match")
              .otherwise("no_reference"))
    return (joined.withColumn("semantic_match_score", match_score())
            .withColumn("reliability_score", reliability_score(match_score()))
            .select(
                hash_key("insight_id", "reference_id").alias("validation_id"), "insight_id",
                "reference_id", "user_id", "session_id", "dynamic_concept_name",
                (validation_time if validation_time is not None else F.col("extracted_at"))
                .alias("validation_time"), "semantic_match_score",
                "reliability_score", F.lit(False).alias("contradiction_flag"),
                F.concat(F.lit("Best reference: "), F.coalesce(F.col("title"), F.lit("")),
                         F.lit(" ("), F.coalesce(F.col("reliability_level"), F.lit("unknown")),
                         F.lit(")")).alias("validation_notes"),
                status.alias("validation_status"), "event_id", "extraction_confidence"))


def question_taxonomy(questions: DataFrame) -> DataFrame:
    """Domain, topic and subtopic nodes over the normalized question paths.

    One rollup (a single shuffle) produces all three levels.
    """
    q = questions.select(
        norm("domain").alias("nd"), norm("topic").alias("nt"), norm("subtopic").alias("ns"),
        trim_spaces("domain").alias("d"), trim_spaces("topic").alias("t"),
        trim_spaces("subtopic").alias("s"), "created_at",
        F.coalesce(F.col("is_active"), F.lit(False)).alias("active"))
    q = q.filter((F.col("nd") != "") & (F.col("nt") != "") & (F.col("ns") != ""))
    rolled = q.rollup("nd", "nt", "ns").agg(
        F.grouping_id().alias("_g"), F.min("d").alias("domain"), F.min("t").alias("topic"),
        F.min("s").alias("subtopic"), F.min("created_at").alias("first_detected_at"),
        F.max("created_at").alias("last_detected_at"), F.max("active").alias("is_active"))
    level = (F.when(F.col("_g") == 0, "subtopic").when(F.col("_g") == 1, "topic")
             .when(F.col("_g") == 3, "domain"))
    nodes = rolled.withColumn("taxonomy_level", level).filter(F.col("taxonomy_level").isNotNull())
    is_sub, is_topic = F.col("taxonomy_level") == "subtopic", F.col("taxonomy_level") == "topic"
    return nodes.select(
        F.when(is_sub, hash_key(F.lit("subtopic"), "nd", "nt", "ns"))
         .when(is_topic, hash_key(F.lit("topic"), "nd", "nt"))
         .otherwise(hash_key(F.lit("domain"), "nd")).alias("taxonomy_id"),
        "taxonomy_level",
        F.when(is_sub, hash_key(F.lit("topic"), "nd", "nt"))
         .when(is_topic, hash_key(F.lit("domain"), "nd")).alias("parent_taxonomy_id"),
        "domain", F.when(is_sub | is_topic, F.col("topic")).alias("topic"),
        F.when(is_sub, F.col("subtopic")).alias("subtopic"),
        F.col("nd").alias("normalized_domain"),
        F.when(is_sub | is_topic, F.col("nt")).alias("normalized_topic"),
        F.when(is_sub, F.col("ns")).alias("normalized_subtopic"),
        "first_detected_at", "last_detected_at", "is_active",
        F.lit("approved").alias("validation_status"), F.lit("question_bank").alias("source_type"))


def classify_concepts(insights: DataFrame, curated: DataFrame) -> DataFrame:
    topics = (curated.filter(F.col("taxonomy_level") == "topic")
              .select(F.col("normalized_topic").alias("normalized_concept")).distinct()
              .withColumn("_topic", F.lit(True)))
    subtopics = (curated.filter(F.col("taxonomy_level") == "subtopic")
                 .select(F.col("normalized_subtopic").alias("normalized_concept")).distinct()
                 .withColumn("_subtopic", F.lit(True)))
    df = (insights.select("insight_id", norm("dynamic_concept_name").alias("normalized_concept"))
          .join(broadcast_if_small(topics), on="normalized_concept", how="left")
          .join(broadcast_if_small(subtopics), on="normalized_concept", how="left"))
    return df.select("insight_id", "normalized_concept",
                     F.when(F.col("_topic"), "use_existing_topic")
                      .when(F.col("_subtopic"), "use_existing_subtopic")
                      .otherwise("new_concept_candidate").alias("action"))


def concept_nodes(classified: DataFrame, validations: DataFrame,
                  references: DataFrame, curated: DataFrame) -> DataFrame:
    """Concept nodes from new-concept candidates, filed under the matched reference.

    Whether a concept is new depends on its name alone, so validations (made
    when their insight was extracted) are folded by name and reference first.
    """
    new = (classified.filter((F.col("action") == "new_concept_candidate")
                             & (F.col("normalized_concept") != ""))
           .select(F.col("normalized_concept").alias("n")).distinct())
    extracted = F.col("validation_time")
    folded = validations.groupBy(norm("dynamic_concept_name").alias("n"), "reference_id").agg(
        F.min("dynamic_concept_name").alias("concept_name"),
        F.min(extracted).alias("first_detected_at"), F.max(extracted).alias("last_detected_at"),
        F.max((F.col("validation_status") == "validated").cast("int")).alias("_validated"),
        F.min(F.struct(extracted.isNull().alias("a"), extracted.alias("b"),
                       F.col("insight_id").alias("c"))).alias("_first"))
    cand = (folded.join(new, on="n")
            .join(references.select("reference_id", F.col("domain").alias("ref_domain"),
                                    F.col("topic").alias("ref_topic"), "title"),
                  on="reference_id", how="left")
            .withColumn("d", norm("ref_domain")).withColumn("t", norm("ref_topic")))
    nodes = cand.groupBy("d", "t", "n").agg(
        F.min("ref_domain").alias("domain"), F.min("ref_topic").alias("topic"),
        F.min("concept_name").alias("concept_name"),
        F.min("first_detected_at").alias("first_detected_at"),
        F.max("last_detected_at").alias("last_detected_at"), F.max("_validated").alias("_validated"),
        F.min(F.struct("_first.*", "title")).alias("_first"))
    nodes = nodes.withColumn("taxonomy_id", hash_key(F.lit("concept"), "d", "t", "n"))
    subs = curated.filter(F.col("taxonomy_level") == "subtopic").select(
        F.col("normalized_domain").alias("d"), F.col("normalized_topic").alias("t"),
        F.col("normalized_subtopic").alias("_ns"), F.col("taxonomy_id").alias("_sub_id"))
    sub_parent = (nodes.select("taxonomy_id", "d", "t", F.lower("_first.title").alias("_lt"))
                  .join(subs, on=["d", "t"], how="inner")
                  .filter(F.instr(F.col("_lt"), F.col("_ns")) > 0)
                  .groupBy("taxonomy_id").agg(F.min("_sub_id").alias("_sub_parent")))
    topics = curated.filter(F.col("taxonomy_level") == "topic").select(
        F.col("normalized_domain").alias("d"), F.col("normalized_topic").alias("t"),
        F.col("taxonomy_id").alias("_topic_parent"))
    nodes = (nodes.join(sub_parent, on="taxonomy_id", how="left")
             .join(topics, on=["d", "t"], how="left"))
    return nodes.select(
        "taxonomy_id", F.lit("concept").alias("taxonomy_level"),
        F.coalesce("_sub_parent", "_topic_parent").alias("parent_taxonomy_id"),
        "domain", "topic", F.lit(None).cast("string").alias("subtopic"), "concept_name",
        F.col("d").alias("normalized_domain"), F.col("t").alias("normalized_topic"),
        F.lit(None).cast("string").alias("normalized_subtopic"),
        F.col("n").alias("normalized_concept_name"), "first_detected_at", "last_detected_at",
        F.lit(True).alias("is_active"),
        F.when(F.col("_validated") == 1, "approved").otherwise("pending").alias("validation_status"),
        F.lit("ai_extraction").alias("source_type"))


def content_taxonomy(curated: DataFrame, concepts: DataFrame) -> DataFrame:
    return curated.withColumn("concept_name", F.lit(None).cast("string")).withColumn(
        "normalized_concept_name", F.lit(None).cast("string")).unionByName(concepts).select(
        "taxonomy_id", "taxonomy_level", "parent_taxonomy_id", "domain", "topic", "subtopic",
        "concept_name", "normalized_domain", "normalized_topic", "normalized_subtopic",
        "normalized_concept_name", "first_detected_at", "last_detected_at", "is_active",
        "validation_status", "source_type")


def node_name(prefix: str = "") -> F.Column:
    """A node's name at its own level."""
    lv = F.col(f"{prefix}taxonomy_level")
    return (F.when(lv == "domain", F.col(f"{prefix}domain"))
            .when(lv == "topic", F.col(f"{prefix}topic"))
            .when(lv == "subtopic", F.col(f"{prefix}subtopic"))
            .when(lv == "concept", F.col(f"{prefix}concept_name")))


def node_normalized_name() -> F.Column:
    lv = F.col("taxonomy_level")
    return (F.when(lv == "domain", F.col("normalized_domain"))
            .when(lv == "topic", F.col("normalized_topic"))
            .when(lv == "subtopic", F.col("normalized_subtopic"))
            .when(lv == "concept", F.col("normalized_concept_name")))


def matchable_names(taxonomy: DataFrame) -> DataFrame:
    """(taxonomy_id, name) for topic, subtopic and concept nodes."""
    return (taxonomy.filter(F.col("taxonomy_level").isin("topic", "subtopic", "concept"))
            .select("taxonomy_id", node_normalized_name().alias("match_name"))
            .filter(F.col("match_name").isNotNull()))


def hierarchy_problems(taxonomy: DataFrame) -> DataFrame:
    parents = taxonomy.select(F.col("taxonomy_id").alias("parent_taxonomy_id"),
                              F.col("taxonomy_level").alias("parent_level"))
    df = taxonomy.select("taxonomy_id", "taxonomy_level", "parent_taxonomy_id").join(
        parents, on="parent_taxonomy_id", how="left")
    lv, plv = F.col("taxonomy_level"), F.col("parent_level")
    allowed = (((lv == "topic") & (plv == "domain")) | ((lv == "subtopic") & (plv == "topic"))
               | ((lv == "concept") & plv.isin("topic", "subtopic")))
    problem = (F.when(lv == "domain", F.when(F.col("parent_taxonomy_id").isNotNull(),
                                             "unexpected_parent"))
               .when(plv.isNull(), "missing_parent")
               .when(~allowed, "wrong_parent_level"))
    return (df.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("taxonomy_id", "taxonomy_level", "parent_taxonomy_id",
                    "parent_level", "problem"))


def ancestor_paths(taxonomy: DataFrame, checkpoint=None) -> DataFrame:
    """Root, depth and root-to-node path of every node, by pointer doubling.

    Each round joins a node's current top ancestor to that ancestor's own
    chain, doubling the resolved distance, so a chain of length L needs about
    log2(L) rounds.  A chain that revisits a node never reaches a root; its
    nodes end with NULL root, depth and path.
    """
    spark = taxonomy.sparkSession
    nodes = taxonomy.select("taxonomy_id", "taxonomy_level", "parent_taxonomy_id",
                            F.coalesce(node_name(), F.lit("")).alias("_name"))
    ids = nodes.select(F.col("taxonomy_id").alias("parent_taxonomy_id"),
                       F.lit(True).alias("_parent_exists"))
    # State: top = farthest known ancestor, depth = steps to it, path = names top..node.
    state = (nodes.join(ids, on="parent_taxonomy_id", how="left")
             .select("taxonomy_id", "taxonomy_level",
                     F.when(F.col("_parent_exists"), F.col("parent_taxonomy_id")).alias("_up"),
                     F.col("taxonomy_id").alias("_top"), F.lit(0).alias("depth"),
                     F.array("_name").alias("_path")))
    total = nodes.count()
    rounds = 0
    while True:
        pending = state.filter(F.col("_up").isNotNull())
        if rounds > 0 and (pending.isEmpty() or rounds > max(1, total).bit_length() + 1):
            break
        anc = state.select(F.col("taxonomy_id").alias("_up"), F.col("_up").alias("_up2"),
                           F.col("_top").alias("_top2"), F.col("depth").alias("_d2"),
                           F.col("_path").alias("_p2"))
        state = (state.join(anc, on="_up", how="left").select(
            "taxonomy_id", "taxonomy_level",
            F.when(F.col("_up").isNotNull(), F.col("_up2")).alias("_up"),
            F.when(F.col("_up").isNotNull(), F.col("_top2")).otherwise(F.col("_top")).alias("_top"),
            F.when(F.col("_up").isNotNull(), F.col("depth") + F.col("_d2") + 1)
             .otherwise(F.col("depth")).alias("depth"),
            F.when(F.col("_up").isNotNull(), F.concat(F.col("_p2"), F.col("_path")))
             .otherwise(F.col("_path")).alias("_path")))
        state = state.checkpoint(eager=True) if checkpoint is None else checkpoint(state)
        rounds += 1
        if rounds > 64:
            break
    resolved = F.col("_up").isNull() & (F.col("depth") <= F.lit(total))
    return state.select(
        "taxonomy_id", "taxonomy_level",
        F.when(resolved, F.col("_top")).alias("root_taxonomy_id"),
        F.when(resolved, F.col("depth")).cast("int").alias("depth"),
        F.when(resolved, F.array_join("_path", " > ")).alias("path"))
