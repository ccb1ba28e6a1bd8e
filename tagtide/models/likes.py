"""Prediction of a post's likes from features available at publication time.

A ridge regression on audience, time and text features gives a baseline prediction. Its residuals
are averaged by author, and the remaining residuals by tag; each post gets the mean effect of its
tags. The effects are joined in as lookup tables, so they scale to any number of authors and tags.
"""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions import tags
from tagtide.functions.dates import DAY, utc_day
from tagtide.functions.numbers import null_to_zero
from tagtide.models.holdout import CUTOFF, split_at
from tagtide.operators.balance import attach
from tagtide.operators.posts import exclude_retweets
from tagtide.runtime.scratch import materialize
from tagtide.sources.datasets import read_tweets

# Each mean is smoothed with this many zero-residual pseudo-observations, so that authors and tags
# with few posts do not dominate the prediction.
AUTHOR_SHRINKAGE = 5
TAG_SHRINKAGE = 20


def predict_likes(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``actual`` and ``predicted`` ln(1 + likes) for original posts from ``cutoff`` on."""
    train, test = split_at(materialize(_build_examples(posts)), cutoff)
    if train.isEmpty():
        return test.select("id", "date", "actual", F.lit(0.0).alias("predicted"))

    regression = LinearRegression(
        labelCol="actual", regParam=1e-3, solver="normal"
    ).fit(train)
    train, test = regression.transform(train), regression.transform(test)
    author_effects = materialize(
        _estimate_effects(train, "user_name", AUTHOR_SHRINKAGE)
    )
    train, test = (
        _apply_effects(df, author_effects, "user_name") for df in (train, test)
    )
    hashtag = F.explode("tags").alias("hashtag")
    tag_effects = _estimate_effects(
        train.select("actual", "prediction", hashtag), "hashtag", TAG_SHRINKAGE
    )
    exploded_tags = test.select("tags").distinct().select("tags", hashtag)
    by_tag_set = attach(exploded_tags, tag_effects, "hashtag", "left").groupBy("tags")
    test = _apply_effects(
        test, by_tag_set.agg(F.avg(null_to_zero("effect")).alias("effect")), "tags"
    )
    predicted = F.greatest("prediction", F.lit(0.0)).alias("predicted")
    return test.select("id", "date", "actual", predicted)


def _build_examples(posts: DataFrame) -> DataFrame:
    valid_posts = (
        exclude_retweets(posts)
        .filter("favorites >= 0")
        .withColumn("mentions", tags.mentions())
    )
    return valid_posts.select(
        "id",
        "date",
        "user_name",
        F.sort_array(F.array_distinct("mentions")).alias("tags"),
        F.log1p("favorites").alias("actual"),
        _build_feature_vector().alias("features"),
    )


def _build_feature_vector() -> Column:
    log_followers = F.log1p(F.greatest("user_followers", F.lit(0)))
    time_of_day_angle = F.pmod(F.unix_seconds("date"), DAY) * (2 * math.pi / DAY)
    features = [
        log_followers,
        log_followers**2,
        F.isnull("user_followers"),
        F.col("user_verified"),
        F.sin(time_of_day_angle),
        F.cos(time_of_day_angle),
        F.weekday(utc_day("date")) >= 5,
        F.log1p(F.length("text")),
        F.col("text").contains("://"),
        F.col("text").contains("@"),
        F.log1p(F.size("mentions")),
    ]
    return array_to_vector(
        F.array(*(null_to_zero(feature.cast("double")) for feature in features))
    )


def _estimate_effects(scored: DataFrame, key: str, shrinkage: int) -> DataFrame:
    smoothed_residual = F.sum(F.col("actual") - F.col("prediction")) / (
        F.count("*") + shrinkage
    )
    return scored.groupBy(key).agg(smoothed_residual.alias("effect"))


def _apply_effects(scored: DataFrame, effects: DataFrame, key: str) -> DataFrame:
    joined = attach(scored, effects, key, "left")
    return joined.withColumn(
        "prediction", F.col("prediction") + null_to_zero("effect")
    ).drop("effect")


def engagement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict likes for original posts in the holdout period, alongside the actual values."""
    return predict_likes(read_tweets(spark, data_dir), CUTOFF)
