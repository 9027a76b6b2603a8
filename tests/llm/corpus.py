"""Builders for small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.compare import SPARK_TYPES, assert_same_rows, collect_sorted_rows
from waymark.definitions import render_reference_sql

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_SYLLABLES = "ba de ki lo mu na pe ri so tu vä ñe zo ßa ché gra".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, blank and very long text, duplicate rows, a duplicate ID, and min/max int64 IDs.
EDGE_CASE_ROWS = [
    (1, prose(1), "web"),
    (1, prose(1), "web"),
    (1, prose(2), "web"),
    (2, None, "web"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c ", "Books"),
    (5, "one", "Books"),
    (6, "Zwei Wörter 😀 hier\x1cund\x85da", None),
    (7, prose(7, 70_000), "étude"),
    (8, prose(1).replace(" ", "\n\t"), "web"),
    (None, prose(1), "web"),
    (None, prose(9), None),
    (None, None, None),
    (-(2**63), prose(10), ""),
    (2**63 - 1, prose(10), ""),
]
# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = """
    key row copies found hash slice size start kept score features probability prediction signature fingerprint origin
    weight terms whole digest secrets shard virtual_slot position a.b
""".split()


def make_corpus(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``source``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES),
        expr("map(1, 2) AS tags"),
    )


def assert_matches_reference_sql(df: DataFrame, folder: str, query_name: str) -> None:
    conn = duckdb.connect(config={"temp_directory": ""})
    for table in ("documents", "pages"):
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
        )
    expected = conn.sql(render_reference_sql(query_name))
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())
