"""Exact integer quantiles computed from a histogram.

Rows are first counted per distinct value, which distributes a skewed group across all tasks. The
resulting histogram is small: non-negative integers that sum to S have at most sqrt(2 S) + 1
distinct values, regardless of the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, group_cols: Sequence[str], column: str, *aggs: Column
) -> DataFrame:
    """Return one row per group and ``column`` value, with its ``frequency`` and any extra ``aggs``.

    Group the result by ``group_cols`` again to use :func:`median` and :func:`percentile`.
    """
    group_window = Window.partitionBy(*group_cols)
    frequencies = df.groupBy(*group_cols, column).agg(
        F.count("*").alias("frequency"), *aggs
    )
    return frequencies.withColumns(
        {
            "at_or_below": F.sum("frequency").over(group_window.orderBy(column)),
            "group_size": F.sum("frequency").over(group_window),
        }
    )


def percentile(column: str, percent: int) -> Column:
    """Aggregate a histogram to the smallest value with at least ``percent``% of rows at or below."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("group_size") * percent, F.col(column)
        )
    )


def median(column: str) -> Column:
    """Aggregate a histogram to its median, averaging the two middle values for an even count."""
    upper_median = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("group_size"), F.col(column))
    )
    return (percentile(column, 50).cast("double") + upper_median) / 2
