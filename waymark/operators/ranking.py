"""Top-k rows and exact quantiles per key, reduced before the shuffle so that hot keys do not overload a task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from waymark.functions.columns import ColumnOrName
from waymark.sources.scratch import stage


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, with a 1-based ``rank``.

    Spark pushes a window group limit below the shuffle, so each task emits at most ``k`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_key(df, keys, order_by, 1).drop("rank")


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``frequency``, cumulative count (``up_to``) and per-key ``total`` for each key and distinct value.

    Intended for low-cardinality values, such as whole days or seconds: one task processes all distinct values of a key.
    """
    window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    return histogram.withColumns(
        {
            "up_to": F.sum("frequency").over(window.orderBy(value_col)),
            "total": F.sum("frequency").over(window),
        }
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a cumulative histogram."""
    return F.min(when(col("up_to") * 100 >= col("total") * percent, col(value_col)))


def with_global_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global 1-based row number as ``rank``, using a distributed sort and per-partition offsets."""
    partition_id = spark_partition_id()
    sorted_df = stage(
        df.orderBy(*order_by).withColumns(
            {"_part": partition_id, "_id": monotonically_increasing_id()}
        )
    )
    offsets, running_count = {}, 0
    for partition, first_id, row_count in sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    ):
        offsets[partition] = running_count + 1 - first_id
        running_count += row_count
    offset = from_json(lit(json.dumps(offsets)), "map<string, bigint>")[
        col("_part").cast("string")
    ]
    return sorted_df.select(*df.columns, (col("_id") + offset).alias("rank"))
