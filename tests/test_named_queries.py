"""Test every named query against its reference SQL on edge-case, sample and empty datasets.

The edge-case dataset runs with broadcast joins disabled to mimic a cluster. On the other two datasets, all queries
except the stored jobs are marked ``exhaustive``.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_dataset
from tests.compare import assert_matches_sql
from waymark.catalog import QUERIES
from waymark.definitions import render_reference_sql, has_reference_sql
from waymark.plans import queries as stored_jobs

# Queries whose reference SQL is named after the result rather than the query.
SQL_NAME_OVERRIDES = {
    "enrich_messages": "enriched_messages",
    "daily_mart_refresh": "control_totals",
    "mart_refresh_restart": "grown_control_totals",
    "stream_event_ingest": "accepted_events",
    "stream_enrich_messages": "enriched_messages",
    "stream_zone_hourly": "zone_hours",
    "stream_friend_recommendations": "recommended_pairs",
}
SQL_NAME_BY_QUERY = {
    name: SQL_NAME_OVERRIDES.get(name, name.removeprefix("stream_")) for name in QUERIES
}
CASES = [
    pytest.param(
        name,
        data,
        marks=(
            []
            if data == "awkward" or hasattr(stored_jobs, name)
            else pytest.mark.exhaustive
        ),
    )
    for data in ("awkward", "sample", "empty")
    for name in QUERIES
    if data == "empty" or has_reference_sql(SQL_NAME_BY_QUERY[name])
]


def check(name: str, spark, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    if has_reference_sql(SQL_NAME_BY_QUERY[name]):
        assert_matches_sql(
            result_df, folder, render_reference_sql(SQL_NAME_BY_QUERY[name])
        )
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def outcomes(request, spark, large_spark, data_root, awkward_dir, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because planning dominates runtime on small tables."""
    inputs = {
        "awkward": (large_spark, awkward_dir),
        "sample": (spark, f"{data_root}/sf0.01"),
        "empty": (spark, write_dataset(tmp_path_factory.mktemp("empty"))),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data): pool.submit(check, name, *inputs[data])
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()
