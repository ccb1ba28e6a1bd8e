"""Filter posts and deduplicate repeated fetches of the same post."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.schemas import POST_COLUMNS


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that push down to the scan."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df


def exclude_retweets(posts: DataFrame) -> DataFrame:
    """Filter out retweets, keeping posts where ``is_retweet`` is false or null."""
    return posts.filter(~F.col("is_retweet").eqNullSafe(True))


def get_earliest_fetches(
    feed: DataFrame, columns: Sequence[str] = POST_COLUMNS
) -> DataFrame:
    """Return ``columns`` from the earliest fetch of each non-null id."""
    return _deduplicate_by_id(feed, columns, F.min_by)


def get_latest_fetches(
    feed: DataFrame, columns: Sequence[str] = POST_COLUMNS
) -> DataFrame:
    """Return ``columns`` from the latest fetch of each non-null id. Also supports streaming."""
    return _deduplicate_by_id(feed, columns, F.max_by)


def _deduplicate_by_id(
    feed: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep one fetch per id. Partial aggregation means each task shuffles only one row per id."""
    payload = F.struct(*(column for column in columns if column != "id"))
    selected_fetch = agg_func(payload, F.struct("fetched_at", "delivery_id")).alias(
        "fetch"
    )
    return (
        drop_nulls(feed, "id").groupBy("id").agg(selected_fetch).select("id", "fetch.*")
    )
