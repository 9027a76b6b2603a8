"""CLI for the corpus operators. Each command reads ``--input`` and writes its result to ``--output``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark.functions.clock import as_utc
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
from waymark.llm.tokens import SEQUENCE_LENGTH, tokenize_into_chunks
from waymark.session import create_session
from waymark.sources.scratch import scratch_scope


def scan_licenses(docs: DataFrame) -> DataFrame:
    """List the licenses declared in each document."""
    return licenses.scan_licenses(docs)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality.drop_low_quality(docs, quality.plan_cascade(docs))


def redact_secrets(
    docs: DataFrame, *, min_bits: float = secret_scan.MIN_GUESS_BITS
) -> DataFrame:
    """Redact keys, tokens, and passwords with an estimated strength of at least --min-bits."""
    return secret_scan.redact_secrets(
        secret_scan.find_secrets(
            docs, secret_scan.build_corpus_vocabulary(docs), min_bits
        )
    )


def drop_toxic(
    docs: DataFrame, *, labels: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train a classifier on a Parquet table of doc_id and toxic, and keep documents that score below the threshold."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(docs, docs.sparkSession.read.parquet(labels)),
        threshold,
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(
    docs: DataFrame, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Keep one document per near-duplicate cluster, transitively linking fingerprints within --max-distance bits."""
    return simhash.drop_near_duplicates(docs, max_distance=max_distance)


def mix(
    docs: DataFrame,
    *,
    weights: str,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Downsample and upsample documents to match the mix given in a Parquet table of source and weight."""
    return mixing.plan_mix(
        docs, docs.sparkSession.read.parquet(weights), budget, max_epochs, seed=seed
    ).apply(docs)


def pack(
    docs: DataFrame, *, vocabulary: str, length: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Tokenize the documents using a Hugging Face tokenizers file and pack them into training sequences."""
    return packing.assemble_sequences(
        packing.pack_pieces(
            tokenize_into_chunks(docs, vocabulary, length, end_id), length
        )
    )


def shard(docs: DataFrame, output: str, *, shards: int, slot_map: str) -> None:
    """Write shards balanced by byte size, using the next version of the slot map in the --slot-map directory."""
    sharding.write_shards(docs, sharding.balance_shards(docs, shards, slot_map), output)


def write_warc(pages: DataFrame, output: str, *, captured_at: str) -> None:
    """Write a table of page_id, url and html as WARC files with an ISO 8601 capture time (UTC by default)."""
    warc.write_warc(pages, output, as_utc(datetime.fromisoformat(captured_at)))


def read_warc(records: DataFrame) -> DataFrame:
    """Read WARC files into a table of records, resolving each revisit record to its original payload."""
    return warc.resolve_revisits(records)


COMMANDS = (
    *(
        scan_licenses,
        drop_low_quality,
        redact_secrets,
        drop_toxic,
        drop_copies,
        drop_near_copies,
    ),
    *(mix, pack, shard, write_warc, read_warc),
)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, deriving each command's options from its function's keyword-only parameters."""
    parser = argparse.ArgumentParser(prog="waymark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", dest="source", required=True)
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for name, param in inspect.signature(job).parameters.items():
            if param.kind is param.KEYWORD_ONLY:
                optional_kwargs = dict(
                    default=param.default, help="default: %(default)s"
                )
                kwargs = (
                    dict(required=True)
                    if param.default is param.empty
                    else optional_kwargs
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", type=param.annotation, **kwargs
                )
    return parser


def _run(spark: SparkSession, job, source: str, output: str, **options) -> None:
    input_df = (
        warc.read_warc(spark, source)
        if job is read_warc
        else spark.read.parquet(source)
    )
    if "output" in inspect.signature(job).parameters:
        job(input_df, output, **options)
    else:
        job(input_df, **options).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = create_session(f"waymark {args.job.__name__}")
    with scratch_scope(spark):
        _run(spark, **vars(args))
