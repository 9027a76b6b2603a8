"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are densities of lexicon words and stems, their proximity to a second-person pronoun, and rates of
uppercase words, punctuation and obfuscated spelling. The lexicon is learned from the labelled texts, so it reflects
their languages and their annotators' definition of toxicity.

To avoid target leakage, the examples are split into folds, and each fold's features are computed with a lexicon
learned from the other folds. One fold is held out from tree training and used for calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waymark.llm.batches import iter_chunk_slices, split_batches, use_small_batches
from waymark.llm.text import let, text_or_empty, word_ngrams, split_words
from waymark.llm.toxicity_features import FEATURES, TokenizedTexts
from waymark.operators.ranking import first_per_key
from waymark.sources.scratch import stage

THRESHOLD = 0.7
MAX_EXAMPLES = 40_000
MAX_LEXICON_ENTRIES = 50_000
FOLDS = 5
TREES, TREE_DEPTH, LEARNING_RATE = 16, 3, 0.3
_MIN_STRENGTH = 0.1
_EXAMPLES_PER_TASK = 100_000
# The isotonic calibration curve has flat segments. Blending in the raw score breaks ties within them.
_RAW_SCORE_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted, calibrated toxicity classifier.

    Each ``lexicon`` row has an ``entry`` and its ``strengths``: one out-of-fold value per fold, followed by the value
    learned from all examples.
    """

    lexicon: pa.Table
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic. It depends only on the document's full text.

        Null and empty texts are scored as having no words. Duplicate rows and other columns are kept, but an existing
        ``score`` is replaced. Empty input returns an empty DataFrame. No shuffle is needed.
        """
        use_small_batches(docs.sparkSession)
        features = _extract_features(
            docs.sparkSession, self.lexicon, text_or_empty(), lit(FOLDS)
        )
        features_df = docs.drop("score").select(
            struct("*").alias("row"), features.alias("features")
        )
        calibrated_df = self.calibration.transform(
            _with_raw_score(self.trees, features_df)
        )
        score = (1 - _RAW_SCORE_WEIGHT) * col("chance") + _RAW_SCORE_WEIGHT * col(
            "raw_score"
        )
        return calibrated_df.select("row.*", score.alias("score"))

    def save(self, spark: SparkSession, folder: str) -> None:
        spark.createDataFrame(self.lexicon).write.parquet(f"{folder}/lexicon")
        self.trees.save(f"{folder}/trees")
        self.calibration.save(f"{folder}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        return cls(
            spark.read.parquet(f"{folder}/lexicon").toArrow(),
            GBTClassificationModel.load(f"{folder}/trees"),
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )


@dataclass(frozen=True)
class ConstantScoreModel:
    """Fallback for single-class or empty training data. Every text gets the same score, below ``THRESHOLD``."""

    chance: float

    def score(self, docs: DataFrame) -> DataFrame:
        return docs.drop("score").withColumn("score", lit(self.chance))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> ToxicityModel | ConstantScoreModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled by a hash of their id. Labels with other values, a null id or no
    matching document are ignored; conflicting labels resolve to toxic. Exact and most near duplicates count once, so
    a frequently repeated insult does not add all of its words to the lexicon. Unless both classes are present, all
    texts score 0, or 0.5 if only toxic examples were seen. Training is deterministic.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    examples_df = stage(_build_training_examples(docs, labels, max_examples, seed))
    counts = {
        (fold, label): count
        for fold, label, count in examples_df.groupBy("fold", "label").count().collect()
    }
    num_examples = sum(counts.values())
    num_toxic = sum(count for (_, label), count in counts.items() if label)
    if num_toxic in (0, num_examples):
        return ConstantScoreModel(0.5 if num_toxic else 0.0)

    lexicon = _learn_lexicon(examples_df, num_toxic / num_examples)
    features = _extract_features(spark, lexicon, col("text"), col("fold"))
    features_df = stage(
        examples_df.select("family", "fold", "label", features.alias("features"))
    )
    # Hold out the fold with the fewest toxic examples. The choice only matters for very small training sets.
    holdout_fold = min(
        range(FOLDS),
        key=lambda fold: (counts.get((fold, 1), 0), counts.get((fold, 0), 0)),
    )
    train_df = features_df.filter(col("fold") != holdout_fold).repartition(
        -(-num_examples // _EXAMPLES_PER_TASK)
    )
    gbt_model = GBTClassifier(
        maxIter=TREES,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        featureSubsetStrategy="0.5",
        maxBins=64,
        seed=seed,
    ).fit(train_df.sortWithinPartitions("family", "label"))

    holdout_df = _with_raw_score(
        gbt_model, features_df.filter(col("fold") == holdout_fold)
    ).select("raw_score", "label")
    # Two anchor points keep the calibration curve rising from 0 to 1 even if the holdout fold lacks a class.
    anchors_df = spark.range(0, 2, 1, 1).selectExpr(
        "double(id) AS raw_score", "int(id) AS label"
    )
    points_df = (
        holdout_df.union(anchors_df)
        .groupBy("raw_score")
        .agg(avg("label").alias("label"), F.count("*").alias("weight"))
    )
    calibration = IsotonicRegression(
        featuresCol="raw_score", weightCol="weight", predictionCol="chance"
    ).fit(points_df)
    return ToxicityModel(lexicon, gbt_model, calibration)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel | ConstantScoreModel,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored_df = model.score(docs.select(struct("*").alias("document"), "text"))
    return scored_df.filter(col("score") < threshold).select("document.*")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return ``text``, ``label``, ``family`` and ``fold`` for the sampled examples, deduplicated by family and label.

    ``family`` is the MinHash of the text's word 5-grams.
    """
    sampled_labels_df = (
        labels.select("doc_id", col("toxic").try_cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    ngrams = let(split_words(col("text")), lambda words: word_ngrams(words, 5))
    minhash = coalesce(
        array_min(transform(ngrams, lambda ngram: xxhash64(ngram))), xxhash64("text")
    )
    deduped_df = first_per_key(
        labelled_df.withColumn("family", minhash),
        ["family", "label"],
        ["doc_id", "text"],
    )
    fold = pmod(xxhash64(lit(seed), "family"), lit(FOLDS)).cast("int")
    return deduped_df.select("text", "label", "family", fold.alias("fold"))


def _learn_lexicon(examples_df: DataFrame, base_rate: float) -> pa.Table:
    """Return the words and stems whose texts are toxic at a rate significantly above ``base_rate``."""
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)
    ]

    def count_doc_frequencies(batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            group_ids = batch["label"].to_numpy() * FOLDS + batch["fold"].to_numpy()
            entries, counts = TokenizedTexts(batch["text"]).texts_with_entry(
                group_ids, len(count_cols)
            )
            yield pa.record_batch(
                [entries, *np.ascontiguousarray(counts.T)], ["entry", *count_cols]
            )

    def compute_strength(excluded_fold: int) -> Column:
        toxic, clean = (
            expr(
                " + ".join(
                    f"{label}_{fold}" for fold in range(FOLDS) if fold != excluded_fold
                )
            )
            for label in ("toxic", "clean")
        )
        # Lower bound of the Wilson score interval for the toxic rate, with z = 2.
        lower_bound = (
            toxic + 2 - 2 * sqrt(try_divide(toxic * clean, toxic + clean) + 1)
        ) / (toxic + clean + 4)
        strength = (lower_bound - base_rate) / (1 - base_rate)
        return when((toxic >= 2) & (strength >= _MIN_STRENGTH), strength).otherwise(0.0)

    return (
        examples_df.mapInArrow(
            count_doc_frequencies,
            ", ".join(["entry string", *(f"{c} long" for c in count_cols)]),
        )
        .filter("entry != ''")
        .groupBy("entry")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        .select(
            "entry", array(*map(compute_strength, range(FOLDS + 1))).alias("strengths")
        )
        .filter(array_max("strengths") > 0)
        .orderBy(array_max("strengths").desc(), "entry")
        .limit(MAX_LEXICON_ENTRIES)
        .toArrow()
    )


def _extract_features(
    spark: SparkSession, lexicon: pa.Table, text: Column, excluded_fold: Column
) -> Column:
    strengths = np.array(lexicon["strengths"].to_pylist()).reshape(-1, FOLDS + 1)
    lexicon_broadcast = spark.sparkContext.broadcast(
        (lexicon["entry"].combine_chunks().cast(pa.string()), strengths)
    )

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        (entries, strengths_by_fold), folds = lexicon_broadcast.value, folds.to_numpy()
        feature_matrix = np.empty((len(texts), len(FEATURES)))
        for chunk in iter_chunk_slices(texts):
            for fold in np.unique(folds[chunk]):
                rows = chunk.start + np.flatnonzero(folds[chunk] == fold)
                feature_matrix[rows] = TokenizedTexts(texts.take(rows)).features(
                    entries, strengths_by_fold[:, fold]
                )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), feature_matrix.ravel()
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in a downstream filter on the score.
    return array_to_vector(featurize.asNondeterministic()(text, excluded_fold))


def _with_raw_score(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )
