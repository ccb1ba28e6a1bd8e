"""Time-based train/test split shared by the built-in models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.dates import timestamp_literal

CUTOFF = datetime(2021, 3, 15, tzinfo=UTC)


def split_at(posts: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split posts into those before ``cutoff`` and those at or after it, dropping null dates."""
    is_before_cutoff = F.col("date") < timestamp_literal(cutoff)
    return posts.filter(is_before_cutoff), posts.filter(~is_before_cutoff)
