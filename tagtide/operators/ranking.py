"""Top-k rankings, row numbers and running totals that avoid a full single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.balance import assign_range_buckets

# Number of hashtags in the dashboard index.
NUM_PUBLISHED_TAGS = 50


def tag_order(metric: str = "count") -> list[Column]:
    """Return sort keys for ``metric`` descending, with hashtag as a deterministic tie-breaker."""
    return [F.desc(metric), F.asc("hashtag")]


def top_tags(
    counts: DataFrame, k: int = NUM_PUBLISHED_TAGS, metric: str = "count"
) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps a heap of ``k`` rows; only those are shuffled."""
    return counts.orderBy(*tag_order(metric)).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``position``.

    Spark also applies the row number limit before the shuffle, so a skewed group shuffles only
    ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= k)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **exprs: Column,
) -> DataFrame:
    """Add a running total for each of ``exprs``, up to and including the current row.

    The group total is also added as ``<name>_total``. ``order_by`` must have no ties within a
    group, and group keys must not be null.

    Rows are split into range buckets that are summed in parallel. Only one subtotal per bucket and
    group is accumulated sequentially, so a group may be as large as the table.
    """
    bucketed = assign_range_buckets(df, *group_cols, *order_by).withColumns(exprs)
    keys = [*group_cols, "range_no"]
    group_window = Window.partitionBy(*group_cols)
    subtotals = bucketed.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in exprs)
    )
    offsets = subtotals.select(
        *keys,
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in exprs),
        *(
            (F.sum(name).over(group_window.orderBy("range_no")) - F.col(name)).alias(
                f"{name}_start"
            )
            for name in exprs
        ),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumns({name: F.sum(name).over(running_window) for name in exprs})
        .join(offsets, keys)
        .withColumns({name: F.col(name) + F.col(f"{name}_start") for name in exprs})
        .drop("range_no", *(f"{name}_start" for name in exprs))
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as ``position``. Scales to groups of any size."""
    return with_running_totals(df, order_by, group_cols, position=F.lit(1)).drop(
        "position_total"
    )
