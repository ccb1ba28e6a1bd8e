"""Hashtag embeddings and synonym detection based on co-occurrence.

A tag's *profile* is a sparse vector of its positive pointwise mutual information (PPMI) with each
word or tag that it co-occurs with. Tags used in similar contexts have similar profiles even if they
never share a post. Synonyms are ranked by the exact cosine similarity of these profiles. Dense
embeddings come from their truncated singular value decomposition, which Word2Vec approximates
(Levy and Goldberg, 2014), without ever loading the full vocabulary on a single machine.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.numbers import null_to_zero, total
from tagtide.functions.tags import tag_set
from tagtide.functions.text import extract_words
from tagtide.operators.balance import attach, join_skewed_lookup
from tagtide.operators.mentions import prevent_filter_pushdown, count_mentions
from tagtide.operators.ranking import top_k_per_group, top_tags
from tagtide.operators.sparse import (
    MatrixAxis,
    Vectors,
    to_dense_matrix,
    materialize_matrix_axes,
)
from tagtide.runtime.scratch import materialize, materialize_with_metrics, release
from tagtide.sources.datasets import read_tweets

# A profile built from this many distinct posts has its weights halved.
SIMILARITY_SHRINKAGE = 5

# Extra dimensions used during iteration to speed up convergence of the retained ones.
_OVERSAMPLING_DIMENSIONS = 16

# Number of query tags per matrix multiplication, which bounds the vector size.
_SOUGHT_AT_ONCE = 64

# Round similarities so that floating-point summation order does not affect tie-breaking.
_DECIMALS = 9

_SCORES_SCHEMA = "hashtag string, synonym string, similarity double"


def build_tag_profiles(posts: DataFrame) -> DataFrame:
    """Return each ``hashtag`` with its distinct ``contexts`` count and a ``weight`` per ``token``.

    A token is a word or a ``#``-prefixed tag. Each co-occurring token has a row, including the tag
    itself. A tag's weights are L2-normalised, or all 0 if no token has positive PMI.
    """
    # Tokens never contain spaces, and a joined string is much smaller to shuffle than an array.
    tokens = F.concat(F.sort_array(extract_words()), F.transform("tags", _tag_to_token))
    contexts = (
        posts.select(prevent_filter_pushdown(tag_set()).alias("tags"), "text")
        .filter(F.size("tags") > 0)
        .select(
            F.array_join("tags", " ").alias("tags"),
            F.array_join(tokens, " ").alias("tokens"),
        )
        .distinct()
    )
    pairs, metrics = materialize_with_metrics(
        contexts.withColumn("tokens", F.split("tokens", " "))
        .select(F.explode(F.split("tags", " ")).alias("hashtag"), "tokens")
        .select("hashtag", F.explode("tokens").alias("token"))
        .groupBy("hashtag", "token")
        .count(),
        meetings=total("count"),
    )
    count = F.col("count")
    is_self_pair = F.col("token") == _tag_to_token(F.col("hashtag"))
    token_totals = materialize(
        pairs.groupBy("token").agg(F.sum(count).alias("of_token"))
    )
    tag_totals = pairs.groupBy("hashtag").agg(
        F.sum(count).alias("of_tag"),
        F.max(F.when(is_self_pair, count)).alias("contexts"),
    )
    expected = F.col("of_tag") / metrics["meetings"] * F.col("of_token")
    # Add-one smoothing of both counts limits the weight of a single co-occurrence with a rare word.
    ppmi = F.greatest(
        F.when(~is_self_pair, F.log((count + 1) / (expected + 1))), F.lit(0.0)
    )
    # Both joins on hashtag read the same columns of this DataFrame, so they reuse one shuffle.
    pair_stats = join_skewed_lookup(pairs, token_totals, "token", frequency="of_token")
    norms = (
        attach(pair_stats, tag_totals, "hashtag")
        .groupBy(*tag_totals.columns)
        .agg(F.sqrt(F.sum(ppmi**2)).alias("length"))
    )
    weight = F.coalesce(F.try_divide(ppmi, "length"), F.lit(0.0)).alias("weight")
    profiles = materialize(
        attach(pair_stats, norms, "hashtag").select(
            "hashtag", "contexts", "token", weight
        )
    )
    release(pairs, token_totals)
    return profiles


def embed_tags(
    profiles: DataFrame, dimensions: int = 32, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Return ``hashtag``, ``contexts`` and a unit ``vector`` (all zeros for an empty profile).

    Uses subspace iteration (Halko, Martinsson and Tropp, 2011). Token vectors are initialised
    randomly, then tag and token vectors are alternately updated as weighted sums of each other until
    the relative gain in variance explained by the leading components is within ``tolerance``. Only
    a small Gram matrix and a bounded number of hub vectors are collected to the driver.
    """
    axes = [f"axis_{i}" for i in range(dimensions + _OVERSAMPLING_DIMENSIONS)]
    by_tag, by_token = _build_weight_matrices(profiles)
    random_init = {
        axis: F.expr(f"hash(key, '{axis}', {seed:d}) / 1e9") for axis in axes
    }
    tags, _ = Vectors.of(
        by_token, by_tag, axes, by_token.table.withColumns(random_init)
    ).multiplied()
    tokens, gram = tags.multiplied()
    rotation, _ = _principal_axes(gram)
    explained = 0.0
    while True:
        release(*tags.stored)
        tags, _ = tokens.rotated(rotation).multiplied()
        release(*tokens.stored)
        tokens, gram = tags.multiplied()
        rotation, singular_values = _principal_axes(gram)
        explained, prev_explained = singular_values[:dimensions].sum(), explained
        if explained - prev_explained <= tolerance * explained:
            break
    release(by_token.table, *tokens.stored)

    top_axes = axes[:dimensions]
    norm = F.sqrt(F.expr(" + ".join(f"{axis} * {axis}" for axis in top_axes)))
    unit_vector = F.array(
        *(null_to_zero(F.try_divide(axis, "length")).cast("float") for axis in top_axes)
    )
    vectors = (
        tags.rotated(rotation * np.sqrt(singular_values))
        .to_frame("hashtag")
        .withColumn("length", norm)
        .select("hashtag", unit_vector.alias("vector"))
    )
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dimensions)
    return (
        profiles.filter(F.col("token") == _tag_to_token(F.col("hashtag")))
        .join(vectors, "hashtag", "left")
        .select("hashtag", "contexts", F.coalesce("vector", zeros).alias("vector"))
    )


def find_synonyms(
    profiles: DataFrame, hashtags: Sequence[str], k: int = 5
) -> DataFrame:
    """For each of ``hashtags``, return the ``k`` most similar tags that never co-occur with it.

    ``similarity`` is the exact cosine similarity of two profiles, shrunk towards zero for synonyms
    used in few posts. A query tag with an empty profile produces no rows.
    """
    query_profiles = profiles.filter(F.col("hashtag").isin(list(hashtags))).drop(
        "contexts"
    )
    nonzero_weights = query_profiles.filter("weight > 0")
    query_tags = sorted(
        tag for (tag,) in nonzero_weights.select("hashtag").distinct().collect()
    )
    by_tag, by_token = _build_weight_matrices(profiles)
    # Every tag is a candidate, even if it shares no tokens with the query tag.
    all_tags = profiles.filter(F.col("token") == _tag_to_token(F.col("hashtag")))
    per_token = nonzero_weights.repartition(by_token.buckets, "token").groupBy(
        F.col("token").alias("key")
    )
    scored = profiles.sparkSession.createDataFrame([], _SCORES_SCHEMA).limit(0)
    for start in range(0, len(query_tags), _SOUGHT_AT_ONCE):
        # With one axis per query tag, a single multiplication yields all similarities in the batch.
        batch_tags = query_tags[start : start + _SOUGHT_AT_ONCE]
        axes = [f"axis_{i}" for i in range(len(batch_tags))]
        weights = per_token.agg(
            *(
                F.sum(F.when(F.col("hashtag") == tag, F.col("weight"))).alias(axis)
                for tag, axis in zip(batch_tags, axes)
            )
        )
        tokens = Vectors.of(by_token, by_tag, axes, by_token.table.join(weights, "key"))
        cosines, _ = tokens.multiplied()
        candidates = (
            query_profiles.filter(F.col("hashtag").isin(batch_tags))
            .groupBy("token")
            .agg(F.collect_list("hashtag").alias("met"))
            .join(all_tags, "token", "right")
            .select("hashtag", "met")
            .join(cosines.to_frame("hashtag").hint("merge"), "hashtag", "left")
        )
        scored = scored.union(
            _prune_synonym_candidates(candidates, batch_tags, axes, k)
        )
    release(by_token.table)
    scored = scored.withColumn("similarity", F.round("similarity", _DECIMALS))
    top_synonyms = top_k_per_group(
        scored, ["hashtag"], [F.desc("similarity"), "synonym"], k
    )
    return top_synonyms.select("hashtag", "position", "synonym", "similarity")


def _prune_synonym_candidates(
    candidates: DataFrame, names: list[str], axes: list[str], k: int
) -> DataFrame:
    """Drop pairs that co-occur or that cannot reach the top ``k`` even after rounding."""

    def prune_batches(batches):
        for batch in batches:
            cosines = to_dense_matrix(batch, axes)
            cooccurring = batch["met"]
            query_idx = pc.index_in(cooccurring.flatten(), pa.array(names)).to_numpy()
            cosines[cooccurring.value_parent_indices().to_numpy(), query_idx] = -np.inf
            threshold = np.sort(cosines, axis=0)[::-1][:k].min(axis=0, initial=np.inf)
            meets_threshold = cosines >= threshold - 2 * 10.0**-_DECIMALS
            row, axis = np.nonzero(meets_threshold & np.isfinite(cosines))
            tags = batch["hashtag"]
            pairs = [
                pa.array(names, tags.type).take(axis),
                tags.take(row),
                cosines[row, axis],
            ]
            yield pa.record_batch(pairs, ["hashtag", "synonym", "similarity"])

    return candidates.mapInArrow(prune_batches, _SCORES_SCHEMA)


def _tag_to_token(hashtag: Column) -> Column:
    return F.concat(F.lit("#"), hashtag)


def _shrinkage_factor() -> Column:
    return F.col("contexts") / (F.col("contexts") + SIMILARITY_SHRINKAGE)


def _build_weight_matrices(profiles: DataFrame) -> tuple[MatrixAxis, MatrixAxis]:
    """Build the weight matrix keyed by tag and by token, shrinking the weights of rare tags."""
    entries = profiles.filter("weight > 0").withColumn(
        "weight", F.col("weight") * _shrinkage_factor()
    )
    return materialize_matrix_axes(entries, "hashtag", "token")


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that orthonormalises the axes, and their singular values, largest first."""
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[0], eigenvalues, 0)
    )
    return (
        eigenvectors / np.where(singular_values > 0, singular_values, np.inf),
        singular_values,
    )


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every hashtag so that tags used in similar contexts have similar vectors."""
    return embed_tags(build_tag_profiles(read_tweets(spark, data_dir)))


def tag_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synonyms for each published hashtag."""
    posts = read_tweets(spark, data_dir)
    published_tags = [row.hashtag for row in top_tags(count_mentions(posts)).collect()]
    return find_synonyms(build_tag_profiles(posts), published_tags)
