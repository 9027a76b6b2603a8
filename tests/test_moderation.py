"""Test account risk features against hand-computed values and risk scores against holdout reviews."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, isnotnull, isnull

from tests.builders import (
    START_TIME,
    day,
    make_enriched_messages,
    make_events_df,
    make_df,
    message,
)
from tests.compare import collect_sorted_rows
from tests.test_models import compute_roc_auc
from waymark.dataset import CUTOFF_TIME
from waymark.models import moderation, queries
from waymark.sources import schemas
from waymark.sources.scratch import stage

EARLY, LATE = date(2025, 1, 5), date(2025, 1, 6)


def timestamp_at(seconds: int):
    return START_TIME + timedelta(seconds=seconds)


def test_latest_conclusive_review_determines_verdict(spark):
    reviews = [
        *((9, 1, EARLY, "human"), (10, 1, EARLY, "Automated")),
        *((11, 2, EARLY, "automated"), (3, 2, LATE, "human ")),
        *((4, 3, EARLY, "automated"), (5, 3, LATE, "unsure"), (6, 3, LATE, None)),
        *((7, None, EARLY, "human"), (8, 4, None, "human")),
    ]
    verdicts_df = moderation.get_latest_verdicts(
        make_df(spark, reviews, schemas.REVIEWS)
    )
    assert collect_sorted_rows(verdicts_df) == [("1", True), ("2", False), ("3", True)]


def test_timer_features_count_regular_intervals_and_ignore_duplicates(large_spark):
    periodic_events = [
        message(1, timestamp_at(seconds))
        for seconds in (0, 7200, 14_403, 21_600, 30_000)
    ]
    human_events = [
        message(2, timestamp_at(seconds)) for seconds in (0, 0, 0, 100, 300)
    ] + [message(2, "n/a"), message(None)]
    assert collect_sorted_rows(
        moderation.compute_timer_features(
            make_events_df(large_spark, periodic_events + human_events)
        )
    ) == [("1", 2), ("2", 0)]


def test_reply_requires_prior_message_from_recipient(large_spark):
    conversation = [
        (1, 2, 3590),
        (2, 1, 3605),
        (2, 1, 3605),
        (2, 1, 3606),
        (1, 2, 3622),
        (2, 3, 3623),
        (1, 1, 3624),
    ]
    events_df = make_events_df(
        large_spark,
        [
            message(sender, timestamp_at(seconds), to=recipient)
            for sender, recipient, seconds in conversation
        ],
    )
    assert collect_sorted_rows(moderation.compute_reply_features(events_df)) == [
        ("1", 1, 0),
        ("2", 1, 1),
    ]


def test_risk_model_trains_only_on_reviews_before_cutoff(spark):
    # Odd-numbered accounts post exactly every 24 hours; even-numbered accounts post at increasing intervals.
    events = [
        message(user, day(n if user % 2 else n * n))
        for user in range(40)
        for n in range(6)
    ]
    profiles_df = stage(
        moderation.build_behaviour_profiles(
            make_events_df(spark, events), make_enriched_messages(spark, events)
        )
    )
    training_reviews = [
        (user, user, EARLY, ("human", "automated")[user % 2]) for user in range(30)
    ]
    flipped_late_reviews = [
        (100 + user, user, LATE, ("automated", "human")[user % 2]) for user in range(40)
    ]

    def compute_scores(accounts_df, reviews) -> dict[str, float]:
        scored_df = moderation.score_account_risk(
            accounts_df, make_df(spark, reviews, schemas.REVIEWS), CUTOFF_TIME
        )
        return dict(collect_sorted_rows(scored_df, "user_id", "score"))

    scores_by_user = compute_scores(profiles_df, training_reviews)
    assert scores_by_user["39"] > scores_by_user["38"]
    assert compute_scores(
        profiles_df.repartition(5), flipped_late_reviews + training_reviews
    ) == pytest.approx(scores_by_user)
    assert set(compute_scores(profiles_df, flipped_late_reviews).values()) == {0.5}


def test_scores_accounts_in_session_with_observed_metrics(spark):
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    feature_exprs = [
        f"id % 2 AS {name}" for name in moderation.FEATURES if name.isidentifier()
    ]
    profiles_df = spark.range(40).selectExpr("string(id) AS user_id", *feature_exprs)
    reviews = [
        (user, user, EARLY, ("human", "automated")[user % 2]) for user in range(30)
    ]
    scored_df = moderation.score_account_risk(
        profiles_df, make_df(spark, reviews, schemas.REVIEWS), CUTOFF_TIME
    )
    assert dict(collect_sorted_rows(scored_df, "user_id", "score")) == {
        str(user): user % 2 for user in range(40)
    }


def test_automated_holdout_accounts_score_higher(spark, data_root):
    scored_df = queries.account_risk(spark, f"{data_root}/sf0.1")
    holdout_df = scored_df.filter(isnull("known_verdict") & isnotnull("later_verdict"))
    rows = collect_sorted_rows(holdout_df, "score", "later_verdict")
    is_flagged, is_automated = np.array(
        [(score >= 0.5, verdict) for score, verdict in rows]
    ).T
    assert is_automated.sum() >= 50 and compute_roc_auc(rows) >= 0.9
    assert (
        is_automated[is_flagged].mean() >= 0.8
        and is_flagged[is_automated].mean() >= 0.7
    )
