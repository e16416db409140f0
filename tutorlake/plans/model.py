"""Struggle-risk model: guarded training, versioned saving and scoring."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.plans.features import ANCHOR_KEY, TRAINING_FEATURES, join_on_anchor

MAX_DEPTH, MIN_ROWS_PER_LEAF, SEED = 3, 1, 42


class TrainingInputError(ValueError):
    """Raised when the training rows cannot train a binary classifier."""


def training_rows(label_df: DataFrame, features: DataFrame) -> DataFrame:
    joined = join_on_anchor(label_df, features, "inner")
    return joined.select(*ANCHOR_KEY, "struggle_label",
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                           for c in TRAINING_FEATURES])


def check_training_input(rows: DataFrame) -> None:
    """Refuse empty input, labels outside {0, 1} or a single class (one aggregate)."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(~F.col("struggle_label").isin(0.0, 1.0)
                                | F.col("struggle_label").isNull()).alias("bad"),
                     F.count_distinct("struggle_label").alias("classes")).first()
    if stats["n"] == 0:
        raise TrainingInputError("no training rows")
    if stats["bad"] > 0:
        raise TrainingInputError("labels outside {0, 1}")
    if stats["classes"] < 2:
        raise TrainingInputError("a single label class")


def pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=TRAINING_FEATURES, outputCol="features",
                                handleInvalid="keep")
    tree = DecisionTreeClassifier(labelCol="struggle_label", featuresCol="features",
                                  maxDepth=MAX_DEPTH, minInstancesPerNode=MIN_ROWS_PER_LEAF,
                                  seed=SEED)
    return Pipeline(stages=[assembler, tree])


def new_version(now: datetime | None = None) -> str:
    stamp = (now or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S%fZ")
    return f"struggle_tree_{stamp}"


def save_model(model: PipelineModel, models_root: str, version: str) -> str:
    """Save under a new version folder; an existing version is never overwritten."""
    path = f"{models_root.rstrip('/')}/{version}"
    model.write().save(path)
    return path


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return (scored.withColumn("struggle_probability", prob)
            .withColumn("prediction", F.when(F.col("struggle_probability") > 0.5, 1.0).otherwise(0.0))
            .drop("features", "rawPrediction", "probability"))


def accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.count(F.lit(1)).cast("long").alias("training_rows"),
        F.coalesce(F.avg((F.col("prediction") == F.col("struggle_label")).cast("double")),
                   F.lit(0.0)).alias("training_accuracy"))
