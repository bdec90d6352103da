"""Partitioning helpers shared by the jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows of a narrow table that one task reads at once.  As model features, in memory,
# so many take about 100 MB.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table over all cores when its partitions keep no more than half
    of them busy (a single large file, say).  With more, moving every row costs more
    than the idle cores would save, so such tables are left alone.

    Meant for tables read from files: asking a plan that contains a shuffle
    for its partition count would run that shuffle under adaptive execution."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if 2 * df.rdd.getNumPartitions() <= target else df


def evenly_dealt(df: DataFrame, n_rows: int) -> DataFrame:
    """``df``, of about ``n_rows`` rows, in even partitions: one per core, or more if
    tasks would get over ``ROWS_PER_TASK`` rows.

    For tables that are persisted and then read many times.  Left as a join or a union
    makes them, they can have hundreds of nearly empty partitions, each of which is a
    task in every pass, or a few that grow with the table."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(n_rows / ROWS_PER_TASK)))
