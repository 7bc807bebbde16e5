"""Predicting an entry's religion code from its flag design.

A random forest learns the religion code from the design attributes: the
counts of bars, stripes, colours and emblems, the colour indicators, and the
main and corner colour words (compared in lower case without surrounding
spaces, since the registry spells them inconsistently). Entries are split
once into training and held-out parts; every entry gets a prediction, and the
held-out ones measure the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo import operators as ops
from vexillo.schema import COLOURS

# Numeric design attributes used as features; a missing value becomes -1.
DESIGN_COUNTS = (
    "bars", "stripes", "colors", *COLOURS, "circles", "crosses", "saltires", "quarters",
    "sunstars", "crescent", "triangle", "icon", "animate", "text",
)
# Colour words used as categorical features.
DESIGN_WORDS = ("mainhue", "topleft", "botright")


def design_features(flags: DataFrame) -> DataFrame:
    """flag_id, religion and the cleaned design attributes."""
    return flags.select(
        "flag_id",
        "religion",
        *[F.coalesce(F.col(c), F.lit(-1)).cast("double").alias(c) for c in DESIGN_COUNTS],
        *[F.coalesce(F.lower(F.trim(F.col(c))), F.lit("?")).alias(c) for c in DESIGN_WORDS],
    )


def religion_pipeline(trees: int = 12, depth: int = 6, seed: int = 7) -> Pipeline:
    """Hashes the colour words, so that no list of them is needed, and trains the forest on them and the counts."""
    hasher = FeatureHasher(inputCols=list(DESIGN_WORDS), outputCol="words", numFeatures=128)
    assembler = VectorAssembler(inputCols=[*DESIGN_COUNTS, "words"], outputCol="features")
    # One word is one of many hashed features, so every split has to look at a good share of them.
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird"
    )
    return Pipeline(stages=[hasher, assembler, forest])


def religion_from_design(flags: DataFrame, held_out: float = 0.2, seed: int = 7) -> DataFrame:
    """Every entry with its religion code, the predicted code and whether it was held out.

    Columns: flag_id, religion, predicted, held_out. An entry is held out by
    a hash of its flag_id, so the split does not depend on partitioning.
    Entries without a religion code get a prediction but take no part in
    training.
    """
    bucket = F.pmod(F.xxhash64(F.col("flag_id"), F.lit(seed)), F.lit(10_000)) / 10_000.0
    data = (
        design_features(flags)
        .withColumn("held_out", bucket < held_out)
    )
    train = data.where(F.col("religion").isNotNull() & ~F.col("held_out"))
    # Whatever numbers the codes are, the forest sees them as 0, 1, 2, ...
    codes = StringIndexer(inputCol="religion", outputCol="label").fit(train)
    # The forest reads its training rows from memory once per level of its trees.
    train = ops.in_small_parts(train, train.count(), "flag_id")
    model = religion_pipeline(seed=seed).fit(codes.transform(train))
    code = F.get(F.array(*[F.lit(int(label)) for label in codes.labels]), F.col("prediction").cast("int"))
    return model.transform(data).select(
        "flag_id",
        "religion",
        code.alias("predicted"),
        "held_out",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: labelled held-out entries, the share predicted right, and the share of the most common code."""
    per_code = (
        predictions.where(F.col("held_out") & F.col("religion").isNotNull())
        .groupBy("religion")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(F.col("predicted") == F.col("religion"), F.lit(1))).alias("right"),
        )
    )
    return per_code.agg(
        F.sum("entries").alias("entries"),
        (F.sum("right") / F.sum("entries")).alias("accuracy"),
        (F.max("entries") / F.sum("entries")).alias("majority_share"),
    )
