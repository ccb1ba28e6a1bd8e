"""Explode posts into one row per hashtag mention and count the mentions.

Both tag columns are read in one scan. The scan, extraction and partial aggregation run in a single
whole-stage codegen loop.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions import tags
from tagtide.functions.dates import utc_day


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters use its result instead of re-evaluating it.

    Spark pushes a filter below a projection by inlining the expression, which doubles the cost of
    a regular expression. It cannot push a filter below the generator that produces its input.
    """
    return F.explode(F.array(expr))


def explode_mentions(posts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per mention, with ``hashtag`` and ``keep_cols``."""
    return posts.select(*keep_cols, F.explode(tags.mentions()).alias("hashtag"))


def explode_tags(posts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per input row and distinct tag, with ``hashtag`` and ``keep_cols``."""
    return posts.select(
        *keep_cols, F.explode(F.array_distinct(tags.mentions())).alias("hashtag")
    )


def explode_labelled(
    df: DataFrame, arrays: Mapping[str, Column], *keep_cols: str
) -> DataFrame:
    """Explode several tag arrays into rows of ``label``, ``ordinal`` and ``hashtag``.

    ``label`` is the array's key in ``arrays``, and ``ordinal`` is the tag's 1-based array index.
    """
    map_args = [
        arg for label, tag_array in arrays.items() for arg in (F.lit(label), tag_array)
    ]
    return (
        df.select(
            *keep_cols, F.explode(F.create_map(*map_args)).alias("label", "found")
        )
        .select(*keep_cols, "label", F.posexplode("found").alias("ordinal", "hashtag"))
        .withColumn("ordinal", F.col("ordinal") + 1)
    )


def count_mentions(posts: DataFrame) -> DataFrame:
    """Count mentions per ``hashtag``. Only partial counts are shuffled, so hot tags are cheap."""
    return explode_mentions(posts).groupBy("hashtag").count()


def count_daily_mentions(posts: DataFrame) -> DataFrame:
    """Count mentions per ``tweet_day`` and ``hashtag``. Posts without a date have a null day."""
    daily_mentions = explode_mentions(posts, utc_day("date").alias("tweet_day"))
    return daily_mentions.groupBy("tweet_day", "hashtag").count()
