"""Join and partitioning helpers that balance tasks under key skew or row explosion."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.runtime.scratch import materialize

# A key with more rows than this is skewed enough to split across tasks.
HOT_KEY_ROWS = 1_000_000

# Size limit for explicit broadcasts.
MAX_BROADCAST_BYTES = 32 * 1024**2

# Number of most frequent keys in a skewed join that are broadcast to avoid a shuffle.
FREQUENT_KEYS = 32_768


def broadcast_if_small(rows: DataFrame, measured_bytes: int | None) -> DataFrame:
    """Add a broadcast hint to ``rows`` unless their measured size exceeds the broadcast limit."""
    return F.broadcast(rows) if (measured_bytes or 0) <= MAX_BROADCAST_BYTES else rows


def attach(
    rows: DataFrame, facts: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``facts``, an aggregate by the join key, splitting hot keys across tasks.

    Adaptive query execution (AQE) broadcasts ``facts`` if small, and otherwise splits skewed
    partitions of ``rows``. Splitting requires both sides to come directly from a shuffle, which an
    aggregate by the join key does not, so the rebalance hint adds a shuffle to ``facts``.
    """
    return rows.join(facts.hint("rebalance"), on, how)


def join_skewed_lookup(
    rows: DataFrame, facts: DataFrame, on: str, frequency: str
) -> DataFrame:
    """Join like :func:`attach`, for a string key with a long-tailed distribution, such as words.

    The ``facts`` with the highest ``frequency`` are broadcast, and only rows with other keys are
    shuffled. Both inputs are read more than once, so they should be materialized.
    """
    short_keys = facts.filter(
        F.octet_length(on) <= MAX_BROADCAST_BYTES // FREQUENT_KEYS
    )
    hot_keys = F.broadcast(
        short_keys.orderBy(F.desc(frequency), on).limit(FREQUENT_KEYS)
    )
    long_tail = attach(rows.join(hot_keys, on, "left_anti"), facts, on)
    return rows.join(hot_keys, on).unionByName(long_tail)


def choose_iterative_join(
    max_rows_per_key: int,
) -> Callable[[DataFrame, DataFrame, str], DataFrame]:
    """Choose a strategy for joining the same rows to a new per-key aggregate on each iteration.

    Without skew, a sort-merge join reuses one shuffle of the rows across iterations and keeps each
    aggregate's partitioning. With a hot key, the extra shuffle in :func:`attach` is worth the cost.
    """
    if max_rows_per_key > HOT_KEY_ROWS:
        return attach
    return lambda rows, facts, on: rows.join(facts.hint("merge"), on)


def assign_range_buckets(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition ID as ``range_no``.

    A window partitioned by a key and ``range_no`` covers at most one bucket, regardless of skew.
    The boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = rows.repartitionByRange(*order)
    return materialize(partitioned.withColumn("range_no", F.spark_partition_id()))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores ahead of an operation that multiplies the row count.

    AQE sizes tasks by their input, and would coalesce a small input into a single partition.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
