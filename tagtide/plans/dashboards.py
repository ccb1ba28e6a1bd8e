"""Datasets for the dashboard views, plus mention totals and shares.

The four chart functions take rows of ``hashtag`` and ``count``, such as a counts table or the
published documents. Their windows run after the top-k limit, on at most ``k`` rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions import tags
from tagtide.functions.numbers import percent, total
from tagtide.operators.mentions import count_mentions, explode_labelled
from tagtide.operators.ranking import (
    NUM_PUBLISHED_TAGS,
    tag_order,
    top_tags,
    with_running_totals,
)
from tagtide.sources.datasets import read_earlier_counts, read_tweets

CHART_BARS = 20


def build_bar_chart(counts: DataFrame, k: int = CHART_BARS) -> DataFrame:
    """Return the top ``k`` tags with their rank."""
    return top_tags(counts, k).select("hashtag", "count", _position("count"))


def build_pie_chart(counts: DataFrame, k: int = NUM_PUBLISHED_TAGS) -> DataFrame:
    """Return the top ``k`` tags with their share of the top-k total."""
    share = F.col("count") / _over_all_rows(F.sum("count"))
    return top_tags(counts, k).select("hashtag", "count", share.alias("share"))


def build_data_table(counts: DataFrame, k: int = NUM_PUBLISHED_TAGS) -> DataFrame:
    """Return the top ``k`` tags with their rank and percentage of the top-k total."""
    pct = percent(F.col("count"), _over_all_rows(F.sum("count")))
    return top_tags(counts, k).select(
        "hashtag", _position("count"), "count", pct.alias("pct")
    )


def build_word_cloud(counts: DataFrame, k: int = NUM_PUBLISHED_TAGS) -> DataFrame:
    """Return the top ``k`` tags, weighted relative to the highest count."""
    weight = F.col("count") / _over_all_rows(F.max("count"))
    return top_tags(counts, k).select("hashtag", "count", weight.alias("weight"))


def bucket_by_tag(documents: DataFrame, size: int = CHART_BARS) -> DataFrame:
    """Sum ``count`` by exact tag and return the top ``size`` buckets with the remaining total."""
    buckets = documents.groupBy("hashtag").agg(
        F.sum("count").alias("total"), F.count("*").alias("documents")
    )
    top_buckets = top_tags(buckets, size, "total").select(
        "hashtag",
        _position("total"),
        "total",
        "documents",
        _over_all_rows(F.sum("total")).alias("shown_total"),
    )
    other_total = documents.agg(F.sum("count")).scalar() - F.col("shown_total")
    return top_buckets.withColumn("other_total", other_total).drop("shown_total")


def compute_mention_totals(posts: DataFrame) -> DataFrame:
    """Return one row with list, text and total mention counts, and the distinct tag count."""
    exploded = explode_labelled(
        posts, {"list": tags.list_mentions(), "text": tags.text_mentions()}
    )
    tag_counts = exploded.groupBy("hashtag").agg(
        F.count_if(F.col("label") == "list").alias("listed"),
        F.count("*").alias("count"),
    )
    return tag_counts.agg(
        total("listed").alias("list_mentions"),
        total(F.col("count") - F.col("listed")).alias("text_mentions"),
        total("count").alias("total_mentions"),
        F.count("*").alias("tags"),
    )


def compute_mention_shares(counts: DataFrame) -> DataFrame:
    """Return every tag with its rank, percentage of all mentions and cumulative share."""
    ranked = with_running_totals(
        counts, tag_order(), position=F.lit(1), mentions=F.col("count")
    )
    return ranked.select(
        "hashtag",
        "count",
        "position",
        percent(F.col("count"), F.col("mentions_total")).alias("pct"),
        (F.col("mentions") / F.col("mentions_total")).alias("running_share"),
    )


def _position(metric_col: str) -> Column:
    return F.row_number().over(Window.orderBy(*tag_order(metric_col))).alias("position")


def _over_all_rows(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy())


def dashboard_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar chart data for the top 20 hashtags."""
    return build_bar_chart(count_mentions(read_tweets(spark, data_dir)))


def dashboard_pie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pie chart data with each published hashtag's share."""
    return build_pie_chart(count_mentions(read_tweets(spark, data_dir)))


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data table with the counts and percentages of the published hashtags."""
    return build_data_table(count_mentions(read_tweets(spark, data_dir)))


def dashboard_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word cloud data with a weight for each published hashtag."""
    return build_word_cloud(count_mentions(read_tweets(spark, data_dir)))


def terms_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the stored counts of all runs by tag, like a terms aggregation on the search index."""
    return bucket_by_tag(read_earlier_counts(spark, data_dir))


def total_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total mention count, broken down by source column."""
    return compute_mention_totals(read_tweets(spark, data_dir))


def tag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hashtags, including the long tail, with their share of all mentions."""
    return compute_mention_shares(count_mentions(read_tweets(spark, data_dir)))
