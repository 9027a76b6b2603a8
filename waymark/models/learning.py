"""Shared model utilities: training on point-in-time snapshots and reproducible use of Spark ML."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    to_date,
)

from waymark.functions.clock import timestamp_or_now
from waymark.functions.columns import ColumnOrName, as_column, sum_of
from waymark.sources.scratch import stage

SEED = 7
ROWS_PER_TRAINING_TASK = 20_000
MAX_TRAINING_TASKS = 20_000


@dataclass(frozen=True)
class Backtest:
    """Point-in-time snapshots (views) of the event log at a UTC midnight and at earlier dates, one horizon apart.

    View 0 is the current snapshot, used for scoring. For each earlier view, the log already contains the outcomes
    within the horizon, which provide the training labels.
    """

    cut_off: datetime
    horizon_days: int = 28
    earlier_views: int = 6

    def days_before(self, time_col: ColumnOrName) -> Column:
        """Return the number of days until the cut-off: 1 on the day before it, and 0 or less from the cut-off on."""
        return datediff(to_date(timestamp_or_now(self.cut_off)), to_date(time_col))

    def earliest_view(self, time_col: ColumnOrName) -> Column:
        """Return the earliest view that includes an event at ``time_col``. View 0 includes all events."""
        view_index = floor((self.days_before(time_col) - 1) / self.horizon_days).cast(
            "int"
        )
        return least(greatest(view_index, lit(0)), lit(self.earlier_views))

    def in_views(self, df: DataFrame, time_col: ColumnOrName) -> DataFrame:
        """Replicate each row for every ``view`` that includes it, adding ``days_ago`` relative to that view."""
        exploded = df.withColumn(
            "view", explode(sequence(lit(0), self.earliest_view(time_col)))
        )
        return exploded.withColumn(
            "days_ago", self.days_before(time_col) - col("view") * self.horizon_days
        )

    def in_horizon(self, time_col: ColumnOrName) -> Column:
        return self.days_before(time_col).between(1 - self.horizon_days, 0)


def as_vector(features: Sequence[ColumnOrName]) -> Column:
    return array_to_vector(
        array(*(as_column(feature).cast("double") for feature in features))
    )


def score_present(
    examples: DataFrame, keep: Sequence[str], features: Mapping[str, Column]
) -> DataFrame:
    """Fit a logistic regression for the boolean ``label`` on the earlier views, and return view 0 with its ``score``.

    The penalty is equivalent to a standard normal prior on each weight, so it only matters for small training sets.
    If either class is missing from the training data, every row gets the smoothed base rate.
    """
    feature_cols = [
        column.cast("double").alias(name) for name, column in features.items()
    ]
    df = stage(
        examples.select(*keep, "view", col("label").cast("double"), *feature_cols)
    )
    df = df.withColumn("features", as_vector(list(features)))
    training_df = df.filter("view > 0")
    scoring_df = df.filter("view = 0")
    row_count, positive_count = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.select(
            *keep, lit((positive_count + 1) / (row_count + 2)).alias("score")
        )
    model = LogisticRegression(regParam=1 / row_count, maxIter=25, tol=1e-4).fit(
        training_df
    )
    weighted_sum = sum_of(
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return scoring_df.select(
        *keep, (1 / (1 + exp(-weighted_sum - model.intercept))).alias("score")
    )


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort using only ``row_count`` and the unique ``key``.

    Seeded sampling depends on both partitioning and row order.
    """
    num_partitions = min(-(-row_count // ROWS_PER_TRAINING_TASK), MAX_TRAINING_TASKS)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def fit_k_means(
    df: DataFrame, key: str, features: Sequence[Column], k: int
) -> list[list[float]]:
    """Fit k-means and return at most ``k`` cluster centres. ``key`` must uniquely identify each row."""
    point = array(*features)
    row_count, min_point, max_point = df.agg(
        count("*"), F.min(point), F.max(point)
    ).first()
    if min_point == max_point:
        # Spark's k-means fails on fewer than two distinct points.
        return [min_point] if row_count else []
    points = repartition_deterministically(
        df.select(key, as_vector(features).alias("features")), key, row_count
    )
    model = KMeans(k=k, seed=SEED, initSteps=3, maxIter=20, tol=1e-2).fit(points)
    return [centre.tolist() for centre in model.clusterCenters()]
