import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns
from waymark.sources.scratch import stage


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def odd_docs(large_spark):
    """``EDGE_CASE_ROWS`` plus columns with conflicting names, in a session with automatic broadcast joins disabled."""
    return stage(with_conflicting_columns(make_corpus(large_spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(spark):
    return stage(make_corpus(spark, []))
