"""Test stay point detection on synthetic trajectories with hand-computed results."""

import math
from datetime import timedelta

from tests.builders import START_TIME, SYDNEY, make_enriched_messages, message
from tests.compare import collect_sorted_rows
from waymark.analytics.stays import detect_stay_points


def position_north(metres: float) -> tuple[float, float]:
    return SYDNEY[0] + math.degrees(metres / 6_371_000), SYDNEY[1]


def timestamp_at(seconds: int):
    return START_TIME + timedelta(seconds=seconds)


def test_stay_ends_on_drift_or_time_gap_but_not_jitter(spark):
    trajectories = {
        # Gradual drift that exceeds the anchor radius at 270 m and again at 540 m.
        1: [(600 * step, 90 * step) for step in range(8)],
        # A gap of exactly one day, a longer gap, then a stay one second below the minimum duration.
        2: [(0, 0), (86_400, 0), (172_801, 0), (174_000, 0)],
        # Jitter of 380 m across the anchor, plus a message with a NaN latitude.
        3: [(0, 0), (400, 190), (600, math.nan), (800, -190), (1200, 190)],
        # A distant outlier splits the trajectory into two segments, each below the minimum duration.
        4: [(0, 0), (700, 0), (800, 5000), (900, 0), (1600, 0)],
    }
    events = [
        message(user, timestamp_at(seconds), position_north(metres))
        for user, points in trajectories.items()
        for seconds, metres in points
    ]
    assert collect_sorted_rows(
        detect_stay_points(make_enriched_messages(spark, events))
    ) == [
        ("1", 1, *position_north(0), 1, timestamp_at(0), timestamp_at(1200), 3),
        ("1", 2, *position_north(270), 1, timestamp_at(1800), timestamp_at(3000), 3),
        ("2", 1, *position_north(0), 1, timestamp_at(0), timestamp_at(86_400), 2),
        ("3", 1, *position_north(0), 1, timestamp_at(0), timestamp_at(1200), 4),
    ]
