"""Daily mention forecasts for the top hashtags."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.numbers import null_to_zero
from tagtide.operators.mentions import count_daily_mentions
from tagtide.operators.posts import drop_nulls
from tagtide.operators.ranking import NUM_PUBLISHED_TAGS
from tagtide.operators.timeline import densify_top_tag_counts
from tagtide.runtime.scratch import materialize, materialize_with_metrics
from tagtide.sources.datasets import read_tweets

FORECAST_WEEK = (date(2021, 3, 22), date(2021, 3, 28))


def forecast_mentions(
    posts: DataFrame,
    start: date,
    end: date,
    k: int = NUM_PUBLISHED_TAGS,
    lookback_days: int = 21,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` daily mentions from ``start`` to ``end`` inclusive.

    A forecast is the tag's level times a weekday factor, both estimated only from earlier days. The
    factors are pooled over the full history and all ``k`` tags, since a single tag has too few
    mentions to estimate them. The level is a median over ``lookback_days``, to be robust to spikes.
    """
    daily_counts, metrics = materialize_with_metrics(
        count_daily_mentions(drop_nulls(posts, "date")),
        start=F.least(F.min("tweet_day"), F.lit(start)),
    )
    series = materialize(
        densify_top_tag_counts(daily_counts, metrics["start"], end, k, before=start)
    )
    day, count = F.col("tweet_day"), F.col("count")
    weekday = F.weekday(day).alias("weekday")
    factors = (
        series.filter(day < start)
        .groupBy(weekday)
        .agg(F.avg(count).alias("weekday_factor"))
    )
    is_recent = day.between(start - timedelta(lookback_days), start - timedelta(1))
    adjusted_count = F.when(is_recent, F.try_divide(count, "weekday_factor"))
    level = F.median(adjusted_count).over(Window.partitionBy("hashtag"))
    raw_level = F.median(F.when(is_recent, count)).over(Window.partitionBy("hashtag"))
    return (
        series.filter(is_recent | (day >= start))
        .select("*", weekday)
        .join(factors, "weekday", "left")
        .withColumn(
            "forecast",
            null_to_zero(F.coalesce(level * F.col("weekday_factor"), raw_level)),
        )
        .filter(day >= start)
        .select("hashtag", "tweet_day", count.alias("actual"), "forecast")
    )


def tag_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of daily mentions for the published hashtags, alongside the actual counts."""
    return forecast_mentions(read_tweets(spark, data_dir), *FORECAST_WEEK)
