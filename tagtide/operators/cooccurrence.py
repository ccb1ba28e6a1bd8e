"""Hashtag co-occurrence within posts.

These operators work on *tag sets*: distinct sorted ``tags`` arrays, each with the number of
``rows`` that have it, so duplicate posts are exploded only once. Pairs are generated within each
tag set, which avoids a self-join of posts on hashtag.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_set
from tagtide.operators.balance import spread
from tagtide.operators.mentions import prevent_filter_pushdown
from tagtide.runtime.scratch import materialize, materialize_with_count

# Tag sets larger than this are pruned and split across tasks before pairs are generated.
WIDE_TAG_SET_SIZE = 64


def build_tag_sets(posts: DataFrame) -> DataFrame:
    """Return each distinct non-empty tag set with its row count."""
    tagged = posts.select(prevent_filter_pushdown(tag_set()).alias("tags")).filter(
        F.size("tags") > 0
    )
    return tagged.groupBy("tags").agg(F.count("*").alias("rows"))


def count_rows_per_tag(tag_sets: DataFrame) -> DataFrame:
    """Count the ``rows`` that contain each ``hashtag``."""
    exploded_tags = tag_sets.select(F.explode("tags").alias("hashtag"), "rows")
    return exploded_tags.groupBy("hashtag").agg(F.sum("rows").alias("rows"))


def count_pairs(tag_sets: DataFrame, min_rows: int = 1) -> DataFrame:
    """Return pairs ``tag_a`` < ``tag_b`` with co-occurrence count ``together`` >= ``min_rows``."""
    wide = tag_sets.filter(F.size("tags") > WIDE_TAG_SET_SIZE)
    if min_rows > 1:
        frequent = count_rows_per_tag(tag_sets).filter(F.col("rows") >= min_rows)
        digest = F.sha2(F.array_join("tags", ","), 256).alias("digest")
        exploded_tags = wide.select(digest, "rows", F.explode("tags").alias("hashtag"))
        wide = _collect_tag_sets(
            exploded_tags.join(frequent, "hashtag", "left_semi"), "digest", "rows"
        )
    # Split wide tag sets into suffixes. Each emits the pairs whose tag_a is in its first block.
    block_starts = F.sequence(F.lit(1), F.size("tags"), F.lit(WIDE_TAG_SET_SIZE))
    suffixes = (
        wide.withColumn("start", F.explode(block_starts))
        .select(F.slice("tags", F.col("start"), F.size("tags")).alias("tags"), "rows")
        .transform(spread)
    )
    narrow = tag_sets.filter(F.size("tags").between(2, WIDE_TAG_SET_SIZE)).select(
        "tags", "rows"
    )
    return (
        narrow.union(suffixes)
        .select(
            "*",
            F.posexplode(F.slice("tags", 1, WIDE_TAG_SET_SIZE)).alias("place", "tag_a"),
        )
        .select("tag_a", F.explode(_tags_after("place")).alias("tag_b"), "rows")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("rows").alias("together"))
        .filter(F.col("together") >= min_rows)
    )


def find_frequent_itemsets(
    tag_sets: DataFrame, min_rows: int, max_size: int
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` ``tags`` that occur in at least ``min_rows`` rows.

    Itemsets grow one tag at a time. A projection pairs a frequent prefix (``stem``) with the later
    tags of a tag set that contains it; infrequent extensions are pruned before the next iteration.
    MLlib's FP-growth is unsuitable because it has no itemset size limit: one heavily duplicated
    post with 50 tags would produce 2^50 itemsets.
    """
    projections = tag_sets.select(
        F.array().cast("array<string>").alias("stem"), "tags", "rows"
    )
    extended_prefix = F.array_append("stem", F.col("hashtag"))
    itemsets_by_size = []
    for _ in range(max_size):
        indexed = materialize(
            projections.withColumn("branch", F.monotonically_increasing_id())
        )
        candidates = indexed.select(
            "branch", "stem", "rows", F.explode("tags").alias("hashtag")
        )
        support = candidates.groupBy("stem", "hashtag").agg(F.sum("rows").alias("rows"))
        frequent, count = materialize_with_count(
            support.filter(F.col("rows") >= min_rows)
        )
        itemsets_by_size.append(frequent.select(extended_prefix.alias("tags"), "rows"))
        if count < 2:
            break
        frequent_extensions = candidates.join(
            frequent, ["stem", "hashtag"], "left_semi"
        )
        projections = (
            _collect_tag_sets(frequent_extensions, "branch", "stem", "rows")
            .select("*", F.posexplode("tags").alias("place", "hashtag"))
            .filter(F.col("place") + 1 < F.size("tags"))
            .groupBy(extended_prefix.alias("stem"), _tags_after("place").alias("tags"))
            .agg(F.sum("rows").alias("rows"))
        )
    return reduce(DataFrame.union, itemsets_by_size)


def _collect_tag_sets(exploded_tags: DataFrame, *keys: str) -> DataFrame:
    return exploded_tags.groupBy(*keys).agg(
        F.sort_array(F.collect_list("hashtag")).alias("tags")
    )


def _tags_after(position_col: str) -> Column:
    return F.slice("tags", F.col(position_col) + 2, F.size("tags"))
