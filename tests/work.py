"""Collect Spark stage metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

METRICS = ("shuffleWriteRecords", "shuffleWriteBytes", "outputRecords")


@contextmanager
def work_of(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with ``METRICS`` summed over all stages run in the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    for stage_id in {
        stage_id
        for job in jobs
        if job
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }:
        attempt = context.statusStore().lastStageAttempt(stage_id)
        metrics.update({name: getattr(attempt, name)() for name in METRICS})
