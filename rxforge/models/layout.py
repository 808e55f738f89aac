"""Partition sizing for model training data."""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.rxforge.training.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 20_000

_MIN_PARTITIONS = 2
_MAX_ROWS_PER_CORE_TASK = 5_000_000


def get_training_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions to use for iterative training.

    The count scales with `row_count`, based on the session's `ROWS_PER_TASK_SETTING`. It is
    independent of cluster size, so seeded training is reproducible on any number of executors.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(math.ceil(row_count / rows_per_task), _MIN_PARTITIONS)


def get_aggregation_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions for additive aggregations, which allow any partitioning.

    Each task adds scheduling and result overhead, so use the fewest per core that fit the rows.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (cores * _MAX_ROWS_PER_CORE_TASK)), 1)
