"""Corpus queries with production settings, run on a folder of ``documents``, ``labels`` and ``pages`` tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    transform,
)

from waymark.llm import (
    exact_dedup,
    licenses,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)
from waymark.llm.text import text_or_empty
from waymark.llm.tokens import tokenize_into_chunks, get_tokenizer_path
from waymark.sources.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0
NUM_SHARDS = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# The pages have no capture timestamp. Use a fixed one to keep the archives reproducible.
CAPTURED_AT = datetime(2025, 1, 6, tzinfo=UTC)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel | toxicity.ConstantScoreModel:
    return toxicity.fit_toxicity(docs, labels.filter(~held_out()))


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token IDs."""
    chunks = tokenize_into_chunks(docs, get_tokenizer_path(VOCABULARY_FILE))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, and their strictest terms."""
    return licenses.scan_licenses(read_table(spark, folder)).withColumn(
        "licenses", array_join("licenses", ",")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained when deduplicating by exact text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the manifest."""
    return build_packing_manifest(read_table(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the pages through WARC files and return them without their HTML."""
    warc_path = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), warc_path, CAPTURED_AT)
    return warc.archived_pages(warc.read_warc(spark, warc_path)).drop("html")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained without the held-out labels."""
    docs = read_table(spark, folder).select("doc_id", "text")
    scored = train_toxicity_model(docs, read_table(spark, folder, "labels")).score(docs)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails either base rule, and whether it passes the cascade."""
    docs = read_table(spark, folder)
    results = quality.evaluate_quality(
        docs, quality.plan_cascade(docs, report=QUALITY_METRICS), QUALITY_METRICS
    )
    is_too_short, is_repetitive = (rule.rejects(results) for rule in quality.BASE_RULES)
    return results.select(
        "doc_id",
        *QUALITY_METRICS,
        (is_too_short | is_repetitive).alias("base_failed"),
        "kept",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its connected component (Hamming distance <= 3)."""
    components = simhash.find_near_duplicates(read_table(spark, folder))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return plan_training_mix(read_table(spark, folder)).usage()


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those spans, and all detected spans."""
    docs = read_table(spark, folder)
    scanned_docs = secret_scan.find_secrets(
        docs, secret_scan.build_corpus_vocabulary(docs)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard, balanced by byte size, and a position (``slot``) within that shard."""
    docs = read_table(spark, folder)
    slot_map = sharding.balance_shards(
        docs, NUM_SHARDS, new_scratch_path(spark, "slot-map")
    )
    size = sharding.record_size().alias("size")
    checksum = crc32(text_or_empty()).alias("text_crc32")
    sharded_docs = sharding.assign_shards(docs, slot_map).select(
        "doc_id", size, checksum, "shard", "virtual_slot"
    )
    return sharding.add_shard_positions(
        sharded_docs, ["doc_id", "text_crc32"]
    ).selectExpr(
        *(
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
            "int(NULL) AS grown_shard",
        ),
        *("virtual_slot", f"{slot_map.version} AS map_version"),
    )
