"""Skew-resistant window operations that avoid sorting a key's entire history in one task.

A window partitioned by key alone sends every row of a hot key to a single task. These operators first process
slices of a key's history: one per clock hour, subdivided if the hour contains a burst. Only a fixed number of
rows per slice are then combined by key, to carry state from one slice to the next.

The first column of every ``order`` must be the timestamp, and the columns together must define a total order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    get,
    isnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from waymark.functions.clock import month_start, time_bucket
from waymark.session import is_broadcastable, get_shuffle_partitions

# Bursts are split at hash-sampled rows, which only determine slice boundaries. The sample size bounds the broadcast
# and scales with the cluster, so that an unsplit burst stays well below one task's share of the table.
ROWS_PER_CUT = 25_000
BOUNDARIES_PER_TASK = 16
MIN_BOUNDARIES_IN_BURST = 3
LONG_SLICE_SECONDS = 365 * 86_400


def _sample_slice_boundaries(
    rows: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    row_hash = xxhash64(key, *order)
    sampled = rows.filter(row_hash < -(2**63) + 2**64 // ROWS_PER_CUT)
    return sampled.orderBy(row_hash).limit(
        BOUNDARIES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )


def _assign_slices(
    rows: DataFrame, key: str, order: Sequence[str], period: Column | None = None
) -> DataFrame:
    """Add a ``_slice`` id that is non-decreasing in ``order`` for each key. ``period`` overrides the hourly bucket."""
    max_boundaries = BOUNDARIES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    bucketed = rows.withColumn(
        "_slice",
        (time_bucket(order[0]) if period is None else period) * (max_boundaries + 1),
    )
    if is_broadcastable(rows):
        return bucketed
    sort_key = struct(*order)
    bursts = (
        _sample_slice_boundaries(bucketed, key, order)
        .groupBy(key, "_slice")
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
        .filter(size("_cuts") >= MIN_BOUNDARIES_IN_BURST)
    )
    slice_offset = aggregate(
        lit([2**bit for bit in reversed(range(max_boundaries.bit_length()))]),
        lit(0),
        lambda acc, step: when(
            get("_cuts", acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )
    return (
        bucketed.join(broadcast(bursts), [key, "_slice"], "left")
        .withColumn(
            "_slice", col("_slice") + when(isnull("_cuts"), 0).otherwise(slice_offset)
        )
        .select(*bucketed.columns)
    )


def assign_month_slices(
    rows: DataFrame, key: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add a slice id for each key's calendar months as column ``name``. Months with a burst get several slices."""
    return _assign_slices(
        rows, key, order, unix_date(month_start(order[0])).cast("long")
    ).toDF(*rows.columns, name)


def _assign_coarse_slices(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Like ``_assign_slices``, but use yearly slices for keys whose entire history is smaller than a burst."""
    year = time_bucket(order[0], LONG_SLICE_SECONDS)
    if is_broadcastable(rows):
        return rows.withColumn("_slice", year)
    hot_key_flags = (
        _sample_slice_boundaries(rows, key, order)
        .groupBy(key)
        .agg((count("*") >= MIN_BOUNDARIES_IN_BURST).alias("_is_busy"))
    )
    return (
        _assign_slices(rows, key, order)
        .join(broadcast(hot_key_flags), key, "left")
        .select(
            *rows.columns,
            when(col("_is_busy"), col("_slice")).otherwise(year).alias("_slice"),
        )
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row.

    A ``depth`` above 1 adds further lags as ``previous_2`` and so on.
    """
    value = struct(*columns)
    lag_cols = {
        offset: "previous" if offset == 1 else f"previous_{offset}"
        for offset in range(1, depth + 1)
    }
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order)
    is_interior = lag(lit(True), depth).over(slice_window) & lead(
        lit(True), depth
    ).over(slice_window)
    # Rows at either end of a slice get a null ``_lane``, so all of a key's boundary rows share one window partition.
    lane_window = Window.partitionBy(key, "_lane").orderBy(*order)
    return (
        _assign_slices(rows, key, order)
        .withColumns(
            {
                name: lag(value, offset).over(slice_window)
                for offset, name in lag_cols.items()
            }
            | {"_lane": when(is_interior, col("_slice"))}
        )
        .withColumns(
            {
                name: coalesce(name, lag(value, offset).over(lane_window))
                for offset, name in lag_cols.items()
            }
        )
        .drop("_slice", "_lane")
    )


def number_runs(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    opens: Callable[[Column, Column], Column],
) -> DataFrame:
    """Split each key's rows into consecutive runs, adding ``previous``, ``opens_run`` and ``run_no``.

    ``opens(previous, current)`` takes two structs of ``columns`` and returns whether the row starts a run; ``previous``
    is null for a key's first row. ``run_no`` is the cumulative count of run starts, including the current row.
    """
    return _number_across_slices(
        _assign_slices(rows, key, order), key, order, columns, opens
    ).drop("_slice")


def summarise_runs(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    opens: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the key, ``run_no``, ``size``, and ``first`` and ``last`` rows of each run defined by ``number_runs``.

    Both rows are structs of ``order`` and ``columns``. Runs are pre-aggregated per slice, so the input is shuffled once.
    """
    row = col("_row")
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order)
    partial_runs = (
        _assign_coarse_slices(rows, key, order)
        .withColumn("_row", struct(*order, *columns))
        .withColumn("_opens", opens(lag(row).over(slice_window), row))
        .withColumn("_part", count_if("_opens").over(_cumulative_window(slice_window)))
        .groupBy(key, "_slice", "_part")
        .agg(
            count("*").alias("size"),
            F.min(row).alias("first"),
            F.max(row).alias("last"),
        )
    )
    numbered = _number_across_slices(
        partial_runs,
        key,
        ["_part"],
        ["first", "last"],
        lambda previous, current: opens(previous["last"], current["first"]),
    )
    return numbered.groupBy(key, "run_no").agg(
        F.sum("size").alias("size"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _number_across_slices(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    opens: Callable[[Column, Column], Column],
) -> DataFrame:
    def is_run_start(previous: Column, current: Column) -> Column:
        return coalesce(opens(previous, current), lit(False))

    value = col("_value")
    previous = col("previous")
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order)
    locally_numbered = (
        rows.withColumn("_value", struct(*columns))
        .withColumns(
            {
                "previous": lag(value).over(slice_window),
                "_lane": lead("_slice").over(slice_window),
            }
        )
        .withColumns(
            {
                "_first": first(value).over(_cumulative_window(slice_window)),
                "_opened": count_if(
                    previous.isNotNull() & is_run_start(previous, value)
                ).over(_cumulative_window(slice_window)),
            }
        )
    )
    # Each slice's last row has a null ``_lane``. It collects state from earlier slices and propagates it to its own.
    lane_window = Window.partitionBy(key, "_lane").orderBy("_slice")
    slice_run_starts = col("_opened") + is_run_start(
        col("_before"), col("_first")
    ).cast("long")
    carried_state = struct(
        (
            F.sum(slice_run_starts).over(_cumulative_window(lane_window))
            - col("_opened")
        ).alias("runs"),
        col("_before").alias("value"),
    )
    return (
        locally_numbered.withColumn("_before", lag(value).over(lane_window))
        .withColumn("_carried", when(col("_lane").isNull(), carried_state))
        .withColumn(
            "_carried",
            first("_carried", ignorenulls=True).over(Window.partitionBy(key, "_slice")),
        )
        .withColumn("previous", coalesce(previous, "_carried.value"))
        .select(
            *rows.columns,
            previous,
            is_run_start(previous, value).alias("opens_run"),
            (col("_carried.runs") + col("_opened")).alias("run_no"),
        )
    )


def as_of_join(
    probes: DataFrame, facts: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Add ``fact`` to distinct ``probes``: a struct of the key's latest fact at or before the probe time, or null.

    Both sides must use the same key and timestamp column names; the rest of ``order`` breaks ties between facts.
    """
    time_col = order[0]
    fact = struct(
        *order, *(name for name in facts.columns if name not in (key, *order))
    )
    combined = probes.withColumn("_is_probe", lit(True)).unionByName(
        facts.select(key, time_col, fact.alias("fact")), allowMissingColumns=True
    )
    # Nulls sort first, so facts precede probes with the same timestamp.
    sliced = _assign_slices(
        combined,
        key,
        [time_col, "_is_probe", "fact", *probes.drop(key, time_col).columns],
    )
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_facts = (
        sliced.groupBy(key, "_slice")
        .agg(F.max("fact").alias("fact"), F.max("_is_probe").alias("_is_probed"))
        .withColumn("fact", F.max("fact").over(prior_slices_window))
        .filter("_is_probed AND fact IS NOT NULL")
        .drop("_is_probed")
    )
    # A carried-forward row has a null timestamp, so it sorts first in its slice.
    slice_window = _cumulative_window(
        Window.partitionBy(key, "_slice").orderBy(time_col, "_is_probe")
    )
    return (
        sliced.unionByName(carried_facts, allowMissingColumns=True)
        .withColumn("fact", F.max("fact").over(slice_window))
        .filter("_is_probe")
        .select(*probes.columns, "fact")
    )
