"""Hashtag recommendations based on the tags that similar authors use.

Authors with the same most-used tag form a cohort. A tag's score is the share of the cohort that
uses it, smoothed towards its share among all authors when the cohort is small.

Every tag is a candidate, but no cross join of authors and tags is needed. For an author who has
used u tags, the top k unused tags are always within the first u + k of their cohort's ranking or
the first u + k of the global ranking.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.models.holdout import CUTOFF, split_at
from tagtide.operators.balance import attach
from tagtide.operators.mentions import explode_tags
from tagtide.operators.posts import drop_nulls
from tagtide.operators.ranking import tag_order, top_k_per_group, with_row_numbers
from tagtide.runtime.scratch import materialize, materialize_with_count
from tagtide.sources.datasets import read_tweets

# Weight of the global prior, expressed as an equivalent number of authors.
PRIOR_AUTHORS = 100

# Sentinel cohort key for the global ranking. Tags are never empty, so it cannot collide.
_GLOBAL_RANKING_KEY = ""
_POSITIONS_PER_ROW = 1000


def recommend_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scoring unused tags for each author who has used a tag."""
    author_tags = explode_tags(drop_nulls(posts, "user_name"), "user_name")
    usage_counts = materialize(author_tags.groupBy("user_name", "hashtag").count())
    popularity = materialize(
        usage_counts.groupBy("hashtag").agg(F.count("*").alias("users"))
    )
    authors, author_count = materialize_with_count(
        usage_counts.join(popularity, "hashtag")
        .groupBy("user_name")
        .agg(
            F.max_by("hashtag", F.struct("count", "users", "hashtag")).alias("cohort"),
            (F.count("*") + k).alias("depth"),
        )
    )

    cohort_counts = (
        usage_counts.join(authors, "user_name").groupBy("cohort", "hashtag").count()
    )
    global_counts = popularity.withColumns(
        {"cohort": F.lit(_GLOBAL_RANKING_KEY), "count": F.lit(0)}
    )
    support = F.col("count") + F.col("users") * PRIOR_AUTHORS / author_count
    tag_support = (
        cohort_counts.join(popularity, "hashtag")
        .unionByName(global_counts)
        .select(F.col("cohort").alias("ranking"), "hashtag", support.alias("support"))
    )
    rankings = with_row_numbers(tag_support, tag_order("support"), ["ranking"])

    cohort_sizes = authors.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    candidate_positions = _generate_rank_positions(
        attach(authors, cohort_sizes, "cohort")
    )
    score = F.max(F.col("support") / (F.col("cohort_size") + PRIOR_AUTHORS)).alias(
        "score"
    )
    scored = (
        candidate_positions.join(rankings.hint("merge"), ["ranking", "position"])
        .groupBy("user_name", "hashtag")
        .agg(score)
        .join(usage_counts, ["user_name", "hashtag"], "left_anti")
    )
    recommendations = top_k_per_group(scored, ["user_name"], tag_order("score"), k)
    return recommendations.select("user_name", "position", "hashtag", "score")


def _generate_rank_positions(authors: DataFrame) -> DataFrame:
    """Generate positions 1 to ``depth`` for both rankings, in blocks to bound the row size."""
    block_starts = F.sequence(F.lit(1), F.col("depth"), F.lit(_POSITIONS_PER_ROW))
    block_end = F.least("depth", F.col("start") + _POSITIONS_PER_ROW - 1)
    return (
        authors.withColumn(
            "ranking", F.explode(F.array("cohort", F.lit(_GLOBAL_RANKING_KEY)))
        )
        .withColumn("start", F.explode(block_starts))
        .withColumn("position", F.explode(F.sequence("start", block_end)))
    )


def tag_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new hashtags to each author, based on posts before the cutoff."""
    train, _ = split_at(read_tweets(spark, data_dir), CUTOFF)
    return recommend_tags(train)
