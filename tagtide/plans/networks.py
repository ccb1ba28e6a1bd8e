"""Graph analytics on tag co-occurrence and on mentions and retweets between accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import (
    fold_case_unicode,
    extract_handles,
    extract_retweeted_author,
)
from tagtide.operators.cooccurrence import count_pairs, build_tag_sets
from tagtide.operators.graph.build import Graph, build_graph
from tagtide.operators.graph.communities import find_communities
from tagtide.operators.graph.components import connected_components, label_groups
from tagtide.operators.graph.cores import compute_core_numbers
from tagtide.operators.graph.pagerank import pagerank
from tagtide.operators.graph.paths import find_nearest_sources, find_tree_roots
from tagtide.operators.mentions import explode_tags
from tagtide.operators.posts import drop_nulls
from tagtide.operators.watchlist import normalize_watchlist
from tagtide.runtime.scratch import materialize
from tagtide.sources.datasets import read_tracked_tags, read_tweets


def build_tag_graph(posts: DataFrame) -> Graph:
    """Build the tag co-occurrence graph, where ``weight`` is the number of rows with both tags.

    The tags of a post form a clique, so ``floor``, the maximum number of other tags in any of a
    tag's posts, is a lower bound on its core number.
    """
    tag_sets = materialize(build_tag_sets(posts))
    nodes = (
        tag_sets.select((F.size("tags") - 1).cast("long").alias("others"), "tags")
        .select(F.explode("tags").alias("name"), "others")
        .groupBy("name")
        .agg(F.max("others").alias("floor"))
    )
    return build_graph(
        nodes, count_pairs(tag_sets).toDF("src", "dst", "weight"), directed=False
    )


def conversations(posts: DataFrame) -> DataFrame:
    """Return each tag with the label (minimum tag) and size of its connected component.

    Linking a post's tags to its first tag yields the same components as linking every pair.
    """
    star_edges = (
        build_tag_sets(posts)
        .select(F.get("tags", 0), F.explode("tags"))
        .toDF("src", "dst")
    )
    edges = materialize(star_edges.distinct())
    components = connected_components(
        edges.select(F.col("dst").alias("node")).distinct(), edges
    )
    labelled = label_groups(components.withColumnRenamed("node", "name"))
    return labelled.toDF("hashtag", "component", "component_size")


def find_nearest_topics(posts: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    """Return the hop count and topic of each tag's nearest tracked tag; null if unreachable."""
    cliques = materialize(
        build_tag_sets(posts)
        .select(F.monotonically_increasing_id(), "tags")
        .toDF("clique", "nodes")
    )
    sources = normalize_watchlist(tracked_tags).toDF("label", "node")
    nodes = cliques.select(F.explode("nodes").alias("node")).distinct()
    distances = nodes.join(find_nearest_sources(cliques, sources), "node", "left")
    return distances.select("node", "hops", "label").toDF("hashtag", "hops", "topic")


def compute_influence(posts: DataFrame) -> DataFrame:
    """Compute each account's in-degree and PageRank in the mention graph."""
    edges = materialize(
        drop_nulls(posts, "user_name")
        .filter(F.col("text").contains("@"))
        .select(
            fold_case_unicode("user_name").alias("src"),
            F.explode(extract_handles()).alias("dst"),
        )
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    endpoints = edges.select(
        F.stack(F.lit(2), "src", F.lit(0), "dst", F.lit(1)).alias("name", "inward")
    )
    accounts = endpoints.groupBy("name").agg(F.sum("inward").alias("mentioned_by"))
    ranked = pagerank(build_graph(accounts, edges, directed=True))
    return ranked.selectExpr("name AS account", "mentioned_by", "rank AS influence")


def find_retweet_cascades(posts: DataFrame) -> DataFrame:
    """Find each tag's retweet cascades, with their root author, start time, size and depth.

    An author's parent for a tag is the account they retweeted when they first used it, provided
    that account had used it strictly earlier.
    """
    valid_posts = drop_nulls(posts, "user_name", "date")
    uses = explode_tags(
        valid_posts.withColumn("via", extract_retweeted_author()),
        "user_name",
        "date",
        "via",
    )
    min_date = F.min("date").alias("date")
    first_uses = materialize(uses.groupBy("hashtag", "user_name", "via").agg(min_date))
    adoptions = materialize(first_uses.groupBy("hashtag", "user_name").agg(min_date))
    parents = (
        first_uses.filter(F.col("via") != "")
        .join(adoptions, ["hashtag", "user_name", "date"], "left_semi")
        .join(adoptions.toDF("hashtag", "via", "via_date"), ["hashtag", "via"])
        .filter(F.col("via_date") < F.col("date"))
        .groupBy("hashtag", F.col("user_name").alias("node"))
        .agg(F.min("via").alias("parent"))
    )
    return (
        find_tree_roots(parents, forest="hashtag")
        .groupBy("hashtag", "root")
        .agg(F.count("*").alias("adopters"), F.max("depth").alias("depth"))
        .join(adoptions.toDF("hashtag", "root", "started_at"), ["hashtag", "root"])
        .select("hashtag", "root", "started_at", "adopters", "depth")
    )


def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the hashtag co-occurrence graph."""
    return conversations(read_tweets(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of hashtags that frequently co-occur."""
    communities = materialize(
        find_communities(build_tag_graph(read_tweets(spark, data_dir)))
    )
    return label_groups(communities).toDF("hashtag", "community", "community_size")


def tag_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's degree and k-core number in the co-occurrence graph."""
    cores = compute_core_numbers(build_tag_graph(read_tweets(spark, data_dir)))
    return cores.withColumn("core", F.col("core").cast("int")).toDF(
        "hashtag", "neighbours", "core"
    )


def topic_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's nearest tracked brand and hop count, to suggest watchlist additions."""
    return find_nearest_topics(
        read_tweets(spark, data_dir), read_tracked_tags(spark, data_dir)
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank over mentions and retweets."""
    return compute_influence(read_tweets(spark, data_dir))


def tag_adoption_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each hashtag's retweet cascades back to their root authors."""
    return find_retweet_cascades(read_tweets(spark, data_dir))
