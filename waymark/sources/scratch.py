"""Stage intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymark.session import is_local, run_concurrently
from waymark.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: on a cluster a temporary folder is not shared.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waymark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current scratch directory."""
    return f"{_scope.get() or scratch_root(spark)}/waymark-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new directory, and delete that directory when the block succeeds.

    Tables staged outside a scope are kept, like Spark's own checkpoints, because a returned DataFrame may still
    read them.
    """
    with files.temporary_folder(spark, scratch_root(spark)) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back, in the ``reader`` session if one is given.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer accurate size statistics.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))
