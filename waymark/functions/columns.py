"""Small helpers for ids, pairs and join conditions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Build an equi-join condition that treats null keys as equal."""
    return all_of(left[key].eqNullSafe(right[key]) for key in keys)


def ordered_pair(
    id_a: ColumnOrName, id_b: ColumnOrName, name: str = "user"
) -> tuple[Column, Column]:
    """Return the smaller id as ``<name>_left`` and the larger as ``<name>_right``. Ids are strings, so '10' < '9'."""
    return least(id_a, id_b).alias(f"{name}_left"), greatest(id_a, id_b).alias(
        f"{name}_right"
    )


def add_side_suffix(
    df: DataFrame, side: str, shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Suffix all columns except ``shared_cols`` with ``_left`` or ``_right``."""
    return df.toDF(
        *(name if name in shared_cols else f"{name}_{side}" for name in df.columns)
    )


def or_zero(name: str) -> Column:
    """Replace nulls with zero, e.g. in a count column after an outer join."""
    return coalesce(name, lit(0)).alias(name)
