"""Five-stage pipeline that turns raw documents into packed training sequences, materializing each stage's output.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last return rows from their input with every column unchanged, regardless of its name. In every stage, null text is
treated as empty, text is never truncated, null IDs sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from waymark.llm import queries
from waymark.llm.exact_dedup import drop_exact_duplicates
from waymark.llm.simhash import drop_near_duplicates
from waymark.llm.toxicity import drop_toxic
from waymark.sources.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop rows scoring >= 0.7. Duplicates are kept or dropped together."""
    return drop_toxic(
        docs,
        queries.train_toxicity_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID even among identical rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance <= 3 and keep one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source reaches its target size.

    A document sampled twice yields two rows with the same ID. Null counts as a separate source, and documents with no
    words are never sampled.
    """
    return queries.plan_training_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicate rows, a position in a 2048-token sequence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging each result as Parquet in the scratch directory."""
    df = queries.read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        df = stage(stage_fn(spark, df, sf_dir))
    return df
