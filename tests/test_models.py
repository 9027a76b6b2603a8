"""Test the models on holdout data and on small or malformed inputs."""

import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests import builders
from tests.builders import (
    PERTH,
    SYDNEY,
    day,
    make_enriched_messages,
    make_events_df,
    make_df,
    haversine,
    message,
    make_subscription,
)
from tests.compare import (
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.work import work_of
from waymark.dataset import Dataset
from waymark.marts.friends import memberships
from waymark.models import accounts, channels, forecast, queries, travel
from waymark.operators.top_sums import top_sums
from waymark.session import run_concurrently

# Each model's ground-truth label column, which is populated from the next delivery.
LABEL_COLUMN_BY_MODEL = {
    "learned_zone_centres": None,
    "user_segments": None,
    "channel_suggestions": "joined",
    "contact_likelihood": "contacted",
    "user_churn": "churned",
    "zone_message_forecast": "actual",
    "next_city": "actual_city_id",
}


def run_models(spark, folder, with_outcomes: bool = True) -> dict[str, list[tuple]]:
    def run_model(name: str) -> list[tuple]:
        result_df = getattr(queries, name)(spark, str(folder))
        return collect_sorted_rows(
            result_df,
            *(
                column
                for column in result_df.columns
                if with_outcomes or column != LABEL_COLUMN_BY_MODEL[name]
            ),
        )

    return dict(
        zip(
            LABEL_COLUMN_BY_MODEL,
            run_concurrently(
                spark, *(partial(run_model, name) for name in LABEL_COLUMN_BY_MODEL)
            ),
        )
    )


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_models(spark, folder)


def compute_roc_auc(rows: list[tuple]) -> float:
    """Return the ROC AUC for rows whose last two fields are a score and a label."""
    scores = pd.Series([row[-2] for row in rows])
    labels = np.array([row[-1] for row in rows])
    assert scores.between(0, 1).all()
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_fitted_centres_have_lower_squared_error_than_city_centres(results, folder):
    points = fetch_sql_rows(
        folder,
        """SELECT a.lat, a.lon, min({haversine_km}) AS km
           FROM {latest_positions} a, (SELECT lat, lng AS lon FROM {city_dimension}) b
           GROUP BY a.user_id, a.lat, a.lon HAVING km <= 500""",
    )
    centres = results["learned_zone_centres"]
    squared_errors_by_centre = defaultdict(list)
    for *position, _ in points:
        km, centre = min(
            (haversine(position, centre[1:3]), centre[:3]) for centre in centres
        )
        squared_errors_by_centre[centre].append(km**2)
    assert len(centres) <= 60
    assert_same_rows(
        centres,
        [
            (*centre, len(errors), sum(errors))
            for centre, errors in squared_errors_by_centre.items()
        ],
    )
    assert sum(centre[-1] for centre in centres) <= 0.8 * sum(
        km**2 for *_, km in points
    )


def test_segments_explain_most_of_the_variance(results, folder):
    rows = results["user_segments"]
    expected_counts = fetch_sql_rows(
        folder,
        """SELECT user_id, count(*) FILTER (event_type = 'message'), count(*) FILTER (event_type = 'reaction'),
                  count(*) FILTER (event_type = 'subscription'),
                  count(DISTINCT event_time::DATE), count(DISTINCT zone_id)
           FROM {activity_log} GROUP BY ALL""",
    )
    assert [row[:-1] for row in rows] == sort_rows(expected_counts)
    features = np.log1p(pd.DataFrame([row[1:-1] for row in rows]))
    segments = [row[-1] for row in rows]
    features = (features - features.mean()) / features.std(ddof=0)
    assert set(segments) == set(range(5))
    assert (
        (features - features.groupby(np.array(segments)).transform("mean")) ** 2
    ).mean(axis=None) <= 0.45


def test_channel_suggestions_beat_popularity_baseline(results, folder):
    members = set(
        fetch_sql_rows(folder, "SELECT user_id, channel_id FROM {channel_memberships}")
    )
    holdout_members = set(
        fetch_sql_rows(
            folder,
            "SELECT user_id, channel_id FROM {channel_memberships:next_delivery}",
        )
    )
    channel_sizes = Counter(channel for _, channel in members)
    suggestions_by_user = defaultdict(list)
    popular_channels = sorted(
        channel_sizes, key=lambda channel: (-channel_sizes[channel], channel)
    )
    for user, rank, channel, score, joined in results["channel_suggestions"]:
        assert (user, channel) not in members and joined == (
            (user, channel) in holdout_members
        )
        suggestions_by_user[user].append((rank, channel, score, joined))
    assert suggestions_by_user.keys() == {user for user, _ in members}
    hits = baseline_hits = 0
    for user, suggestions in suggestions_by_user.items():
        ranks, channel_ids, scores, joined = zip(*suggestions)
        assert (
            ranks == tuple(range(1, 11))
            and len(set(channel_ids)) == 10
            and list(scores) == sorted(scores, reverse=True)
        )
        baseline_channels = [
            channel for channel in popular_channels if (user, channel) not in members
        ][:10]
        hits = hits + sum(joined)
        baseline_hits = baseline_hits + sum(
            (user, channel) in holdout_members for channel in baseline_channels
        )
    assert hits >= 2 * baseline_hits


def test_channel_suggestions_beat_popularity_baseline_in_backtest(spark, folder):
    events_df = Dataset(spark, folder).events
    train_df = memberships(events_df.where("load_date < '2024-11-01'"))
    members = set(collect_sorted_rows(train_df))
    new_members = (
        set(
            collect_sorted_rows(
                memberships(
                    events_df.where("load_date BETWEEN '2024-11-01' AND '2024-11-28'")
                )
            )
        )
        - members
    )
    channel_sizes = Counter(channel for _, channel in members)
    popular_channels = sorted(
        channel_sizes, key=lambda channel: (-channel_sizes[channel], channel)
    )
    users = {user for user, _ in members}
    candidates_by_user = {
        user: [
            channel for channel in popular_channels if (user, channel) not in members
        ]
        for user, _ in new_members
        if user in users
    }
    baseline_hits = sum(
        channel in candidates_by_user.get(user, ())[:10]
        for user, channel in new_members
    )
    hits = len(
        new_members.intersection(
            collect_sorted_rows(
                channels.suggest_channels(train_df), "user_id", "channel_id"
            )
        )
    )
    assert hits >= 2 * baseline_hits > 0


def test_suggests_all_remaining_channels_when_fewer_than_top_k(spark):
    members = (
        [("most", str(n)) for n in range(40)]
        + [("all", str(n)) for n in range(43)]
        + [("one", "0")]
    )
    result_df = channels.suggest_channels(
        make_df(spark, members, "user_id string, channel_id string")
    )
    assert collect_sorted_rows(result_df.groupBy("user_id").count()) == [
        ("most", 3),
        ("one", 10),
    ]


def test_channel_suggestions_match_brute_force_scoring(large_spark):
    rng = random.Random(0)
    channels_by_user = {
        str(user): {"giant", *map(str, rng.sample(range(40), rng.randrange(5)))}
        for user in range(150)
    }
    channel_sizes = Counter(
        channel for subscribed in channels_by_user.values() for channel in subscribed
    )
    cooccurrences = Counter(
        pair
        for subscribed in channels_by_user.values()
        for pair in permutations(subscribed, 2)
    )
    popular_channels = sorted(
        channel_sizes, key=lambda channel: (-channel_sizes[channel], channel)
    )
    expected = []
    for user, subscribed in channels_by_user.items():
        scores = Counter(
            {
                channel: round(1e9 / rank)
                for rank, channel in enumerate(
                    popular_channels[: len(subscribed) + 3], 1
                )
            }
        )
        for (channel, candidate), members in cooccurrences.items():
            scores[candidate] += (
                round(1e12 * members / (channel_sizes[channel] + 3))
                if channel in subscribed and members > 1
                else 0
            )
        top_channels = sorted(
            scores.keys() - subscribed, key=lambda channel: (-scores[channel], channel)
        )[:3]
        expected += [
            (user, rank, channel, scores[channel] / 1e12)
            for rank, channel in enumerate(top_channels, 1)
        ]
    members = [
        (user, channel)
        for user, subscribed in channels_by_user.items()
        for channel in subscribed
    ]
    result_df = channels.suggest_channels(
        make_df(large_spark, members, "user_id string, channel_id string"), top=3
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_large_channel_links_do_not_fan_out_per_member(large_spark):
    # Every user belongs to three large channels, each of which co-occurs with all 500 small channels.
    members = [
        (str(user), channel)
        for user in range(1000)
        for channel in ("a", "b", "c", str(user // 2))
    ]
    members = make_df(large_spark, members, "user_id string, channel_id string")
    with work_of(large_spark) as metrics:
        assert len(channels.suggest_channels(members).collect()) == 10_000
    assert (
        0 < metrics["shuffleWriteRecords"] + metrics["outputRecords"] < 1000 * 500 / 2
    )


@pytest.mark.parametrize("links_per_tile", [1500, 10**6])
def test_top_sums_are_exact_for_long_lists_with_ties_at_any_tile_size(
    spark, links_per_tile
):
    rng = random.Random(1)
    weights_by_source = [
        {target: rng.randint(1, 3) for target in rng.sample(range(700), size)}
        for size in (1, 9, 300, 600) * 4
    ]
    sources_by_owner = {
        owner: rng.sample(range(17), rng.randint(1, 6)) for owner in range(200)
    }
    expected = []
    for owner, sources in sources_by_owner.items():
        totals = sum(
            (
                Counter(weights_by_source[source])
                for source in sources
                if source < len(weights_by_source)
            ),
            Counter(),
        )
        top_targets = sorted(
            totals.keys() - set(sources), key=lambda target: (-totals[target], target)
        )[:5]
        expected += [
            (owner, target, totals[target], rank)
            for rank, target in enumerate(top_targets, 1)
        ]
    owner_sources_df = make_df(
        spark,
        [
            (owner, source)
            for owner in sources_by_owner
            for source in sources_by_owner[owner]
        ],
        "owner long, source long",
    )
    links = [
        (source, *link)
        for source, weights in enumerate(weights_by_source)
        for link in weights.items()
    ]
    result_df = top_sums(
        owner_sources_df,
        make_df(spark, links, "source long, target long, weight long"),
        5,
        60,
        links_per_tile,
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_every_observed_route_is_scored(spark, monkeypatch):
    visits = [
        (user, day_offset, city)
        for user in range(2, 9)
        for day_offset, city in ((0, 1), (1, user))
    ] + [(99, 0, 1)]
    rows = [
        (str(user), day(day_offset), f"{user}-{day_offset}", city)
        for user, day_offset, city in visits
    ]
    messages_df = make_df(
        spark,
        rows,
        "user_id string, event_time timestamp, message_id string, city_id int",
    )
    monkeypatch.setattr(travel, "score_present", Mock(wraps=travel.score_present))
    travel.predict_next_city(messages_df, messages_df, queries.BACKTEST)
    candidates_df = travel.score_present.call_args.args[0].where("user_id = '99'")
    assert collect_sorted_rows(candidates_df, "city_id") == [
        (city,) for city in range(2, 9)
    ]


def test_ridge_shrinkage_decreases_with_sample_size(spark):
    coefficients = [
        forecast.fit_ridge(spark.range(num_rows), [lit(1.0)], lit(2.0), lit(1.0))
        for num_rows in (0, 10, 990)
    ]
    assert coefficients == [[0], [pytest.approx(1)], [pytest.approx(1.98)]]


def test_contacted_pairs_score_higher(results, folder):
    rows = results["contact_likelihood"]
    expected = fetch_sql_rows(
        folder,
        """SELECT user_left, user_right, two_way IS NOT NULL
           FROM {recommended_pairs} LEFT JOIN {contact_pairs:next_delivery} USING (user_left, user_right)""",
    )
    assert [
        (left, right, contacted) for left, right, _, contacted in rows
    ] == sort_rows(expected)
    assert compute_roc_auc(rows) >= 0.6


def test_churned_users_score_higher(results, folder):
    rows = results["user_churn"]
    expected = fetch_sql_rows(
        folder,
        """SELECT user_id, max(event_time) AS last_time, user_id NOT IN (
               SELECT user_id FROM {typed_events:next_delivery}
               WHERE user_id IS NOT NULL AND event_time >= '2025-01-06' AND event_time < '2025-02-03')
           FROM {typed_events} WHERE user_id IS NOT NULL AND event_time < '2025-01-06'
           GROUP BY user_id HAVING last_time >= DATE '2025-01-06' - 84""",
    )
    assert [
        (user, last_time, churned) for user, last_time, _, churned in rows
    ] == sort_rows(expected)
    assert compute_roc_auc(rows) >= 0.7


def test_forecast_beats_constant_baseline(results, folder):
    rows = results["zone_message_forecast"]
    expected = fetch_sql_rows(
        folder,
        """SELECT city_id, day, baseline, count(event_time)
           FROM (SELECT city_id,
                        count(*) FILTER (event_time >= '2024-12-09' AND event_time < '2025-01-06') / 28 AS baseline
                 FROM {enriched_messages} WHERE city_id IS NOT NULL GROUP BY ALL)
           CROSS JOIN (SELECT DATE '2025-01-06' + n::INT AS day FROM range(28) days(n))
           LEFT JOIN (SELECT *, event_time::DATE AS day FROM {enriched_messages:next_delivery}) USING (city_id, day)
           GROUP BY ALL""",
    )
    assert_same_rows(
        [(zone, date, baseline, actual) for zone, date, _, baseline, actual in rows],
        expected,
    )
    predicted, baseline, actual = np.array([row[2:] for row in rows]).T
    assert (predicted >= 0).all() and abs(predicted - actual).sum() < abs(
        baseline - actual
    ).sum()


def test_next_city_prediction_meets_accuracy_threshold(results, folder):
    rows = results["next_city"]
    expected = fetch_sql_rows(
        folder,
        """SELECT a.user_id, a.city_id, first(b.city_id ORDER BY b.n)
           FROM (FROM {numbered_messages} WHERE city_id IS NOT NULL QUALIFY n = max(n) OVER (PARTITION BY user_id)) a
           LEFT JOIN {numbered_messages:next_delivery} b
                  ON a.user_id = b.user_id AND b.event_time > a.event_time AND b.city_id <> a.city_id
           GROUP BY ALL""",
    )
    assert [(user, current, actual) for user, current, _, actual in rows] == sort_rows(
        expected
    )
    assert all(predicted not in (None, current) for _, current, predicted, _ in rows)
    assert (
        np.mean(
            [
                predicted == actual
                for *_, predicted, actual in rows
                if actual is not None
            ]
        )
        >= 0.3
    )


def test_flags_only_known_automated_account(spark, folder):
    assert collect_sorted_rows(
        queries.automated_accounts(spark, folder).where("is_automated"), "user_id"
    ) == [("417",)]


def test_flagging_requires_multiple_signals_and_flagged_accounts_can_be_excluded(spark):
    spammer_events = [
        message(1, day(n / 97), [SYDNEY, PERTH][n % 2], to=1000 + n) for n in range(300)
    ]
    stationary_user_events = [message(2, day(n + 0.4), to=3) for n in range(80)]
    events = (
        spammer_events
        + stationary_user_events
        + [message(user, to=user + 1) for user in range(3, 40)]
    )
    flags_df = accounts.flag_automated_accounts(
        make_events_df(spark, events), make_enriched_messages(spark, events)
    )
    assert collect_sorted_rows(
        flags_df.where("size(signs) > 0"), "user_id", "signs", "is_automated"
    ) == [
        (
            "1",
            ("high_volume", "never_sleeps", "impossible_travel", "unanswered_outreach"),
            True,
        ),
        ("2", ("fixed_position",), False),
    ]
    assert (
        accounts.exclude_accounts(
            make_events_df(spark, events), flags_df.where("is_automated")
        ).count()
        == len(events) - 300
    )


def test_zone_mart_without_automated_counts_only_human_accounts(spark, tmp_path):
    spammer_events = [
        message(1, day(n / 97), [SYDNEY, PERTH][n % 2], to=1000 + n) for n in range(300)
    ] + [make_subscription(1, 5)]
    human_events = [message(user, to=user + 1) for user in range(3, 40)] + [
        make_subscription(3, 5)
    ]
    mart_df = queries.zone_mart_without_automated(
        spark, builders.write_dataset(tmp_path, spammer_events + human_events)
    )
    assert collect_sorted_rows(mart_df) == [(1, 1, 1, 37, 0, 1, 37, 37, 0, 1, 37)]


def test_predictions_are_independent_of_row_order_and_holdout_data(
    spark, large_spark, awkward_dir, tmp_path
):
    for path in Path(awkward_dir).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table[:0] if path.stem == "geo_events_new" else table[::-1],
            tmp_path / path.name,
        )
    rerun_predictions = run_models(large_spark, tmp_path, with_outcomes=False)
    for name, predictions in run_models(
        spark, awkward_dir, with_outcomes=False
    ).items():
        assert predictions and not {None, "NaN", math.inf} & {
            value for row in predictions for value in row
        }, name
        assert_same_rows(rerun_predictions[name], predictions)


def test_models_handle_insufficient_training_data(spark, tmp_path):
    events = [
        row
        for user in (1, 2)
        for row in (message(user, day(365)), make_subscription(user, 5, day(365)))
    ]
    assert {
        name: len(rows)
        for name, rows in run_models(
            spark, builders.write_dataset(tmp_path, events)
        ).items()
    } == {
        "learned_zone_centres": 1,
        "user_segments": 2,
        "channel_suggestions": 0,
        "contact_likelihood": 1,
        "user_churn": 2,
        "zone_message_forecast": 28,
        "next_city": 2,
    }
