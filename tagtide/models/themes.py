"""Unsupervised theme discovery for posts with or without hashtags.

Posts are too short to cover several themes, so the model is a mixture of unigrams in which each
post draws all its words from one theme (Nigam et al., 2000). It is fitted by
expectation-maximisation (EM): each task sums the expected word counts for its partition, and only
the totals are collected. Feature hashing keeps those totals a fixed size. Hashtags are not used in
fitting; they are only counted per theme afterwards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_set
from tagtide.functions.text import extract_words
from tagtide.operators.ranking import top_k_per_group
from tagtide.runtime.scratch import materialize, staged
from tagtide.sources.datasets import read_tweets

NUM_FEATURES = 2**15

# Total pseudo-count per theme, distributed by corpus frequency, so no word has zero probability.
PRIOR_WORDS = 1000

# The step size grows by this factor on each iteration while the objective keeps improving.
_STEP_SIZE_GROWTH = 1.3

# Sentinel cell index under which a task emits its log-likelihood alongside its counts.
_LOG_LIKELIHOOD_CELL = -1
_NO_THEME = -1


def assign_themes(posts: DataFrame, k: int = 12, tolerance: float = 1e-5) -> DataFrame:
    """Return each row's ``id``, ``tags``, ``words`` and most likely ``theme`` (null if no words).

    Fitting stops when a standard EM step gains less than ``tolerance`` in per-word log-likelihood.
    """
    tokenized = materialize(
        posts.select("id", tag_set().alias("tags"), extract_words().alias("words"))
    )
    has_words = F.size("words") > 0
    hashed_words = F.sort_array(
        F.transform("words", lambda word: F.pmod(F.hash(word), NUM_FEATURES))
    )
    # Deduplicate the training documents so that an account repeating a text cannot dominate a theme.
    with staged(
        tokenized.filter(has_words).select(hashed_words.alias("features")).distinct()
    ) as documents:
        model = _fit(documents, k, tolerance)

    @F.arrow_udf("int")
    def predict_theme(features: pa.Array) -> pa.Array:
        return pa.array(
            _compute_log_likelihoods(model, features).argmax(axis=1), pa.int32()
        )

    assignments = tokenized.filter(has_words).withColumn(
        "theme", predict_theme(hashed_words)
    )
    return assignments.unionByName(
        tokenized.filter(~has_words), allowMissingColumns=True
    )


def _fit(documents: DataFrame, k: int, tolerance: float) -> np.ndarray:
    """Fit the mixture model and return the log-probability of each feature in each theme.

    Uses adaptive overrelaxed EM to speed up convergence (Salakhutdinov and Roweis, 2003).
    """
    theme = F.pmod(F.xxhash64("features"), k).alias("theme")
    random_init = documents.select(
        theme, F.explode("features").alias("feature")
    ).select(
        (F.col("feature") * k + F.col("theme")).alias("cell"),
        F.lit(1.0).alias("expected"),
    )
    counts, _ = _totals(random_init, k)
    corpus_counts = counts.sum(axis=1, keepdims=True) + 1 / NUM_FEATURES
    prior = PRIOR_WORDS * corpus_counts / corpus_counts.sum()

    model = em_update = _log_softmax(np.log(counts + prior))
    best_objective, step_size = -np.inf, 1.0
    while True:
        counts, log_likelihood = _totals(_compute_expected_counts(documents, model), k)
        objective = (log_likelihood + (prior * model).sum()) / corpus_counts.sum()
        gain = objective - best_objective
        if gain > 0:
            best_objective = objective
            em_update = _log_softmax(np.log(counts + prior))
        if gain < tolerance and step_size == 1:
            return em_update
        step_size = step_size * _STEP_SIZE_GROWTH if gain >= tolerance else 1.0
        model = _log_softmax(model + step_size * (em_update - model))


def _log_softmax(log_weights: np.ndarray) -> np.ndarray:
    shifted = log_weights - log_weights.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def _totals(counts: DataFrame, k: int) -> tuple[np.ndarray, float]:
    """Sum the ``expected`` counts per feature and theme, and the log-likelihood, across tasks."""
    totals = counts.groupBy("cell").agg(F.sum("expected").alias("expected")).toArrow()
    cells = np.zeros(NUM_FEATURES * k + 1)
    cells[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    return (
        cells[:_LOG_LIKELIHOOD_CELL].reshape(NUM_FEATURES, k),
        cells[_LOG_LIKELIHOOD_CELL],
    )


def _compute_log_likelihoods(model: np.ndarray, features: pa.Array) -> np.ndarray:
    """Return the log-likelihood of each post's words under each theme."""
    lengths = features.value_lengths().to_numpy()
    word_log_probs = model[features.flatten().to_numpy()]
    return np.add.reduceat(word_log_probs, lengths.cumsum() - lengths, dtype=np.float64)


def _compute_expected_counts(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Run the E-step: sum each partition's word counts, weighted by posterior theme probability."""
    model_float32 = model.astype(np.float32)

    def aggregate_partition(batches):
        totals = np.zeros(model_float32.shape)
        log_likelihood = 0.0
        for batch in batches:
            features = batch["features"]
            scores = _compute_log_likelihoods(model_float32, features)
            log_evidence = np.logaddexp.reduce(scores, axis=1, keepdims=True)
            posteriors = np.exp(scores - log_evidence).repeat(
                features.value_lengths().to_numpy(), axis=0
            )
            words = features.flatten().to_numpy()
            totals += np.stack(
                [np.bincount(words, weights, NUM_FEATURES) for weights in posteriors.T],
                axis=1,
            )
            log_likelihood += log_evidence.sum()
        cells = np.flatnonzero(totals)
        expected = np.append(totals.ravel()[cells], log_likelihood)
        yield pa.record_batch(
            {"cell": np.append(cells, _LOG_LIKELIHOOD_CELL), "expected": expected}
        )

    return documents.mapInArrow(aggregate_partition, "cell bigint, expected double")


def describe_themes(assignments: DataFrame, terms: int = 10) -> DataFrame:
    """Return each theme's row count, untagged row count, and most distinctive words and hashtags.

    Terms are ranked by Pearson residual: observed minus expected row count in the theme, in
    standard deviations. Rows without words are grouped under a null theme.
    """
    assignments = materialize(assignments.drop("id").fillna(_NO_THEME, ["theme"]))
    sizes = assignments.groupBy("theme").agg(
        F.count("*").alias("tweet_rows"),
        F.count_if(F.size("tags") == 0).alias("untagged_rows"),
    )
    sizes = sizes.withColumn(
        "share", F.col("tweet_rows") / assignments.agg(F.count("*")).scalar()
    )
    stacked_terms = F.stack(
        F.lit(2), F.lit("word"), "words", F.lit("tag"), "tags"
    ).alias("kind", "terms")
    expected = F.sum("count").over(Window.partitionBy("kind", "term")) * F.col("share")
    scored = (
        assignments.select("theme", stacked_terms)
        .select("theme", "kind", F.explode("terms").alias("term"))
        .groupBy("theme", "kind", "term")
        .count()
        .join(F.broadcast(sizes), "theme")
        .withColumn("excess", (F.col("count") - expected) / F.sqrt(expected))
    )
    top_terms = top_k_per_group(
        scored, ["theme", "kind"], [F.desc("excess"), "term"], terms
    )

    def concat_terms(kind: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("kind") == kind, F.struct("position", "term"))
        )
        return F.array_join(F.sort_array(entries)["term"], ",").alias(f"top_{kind}s")

    term_lists = top_terms.groupBy("theme").agg(
        concat_terms("word"), concat_terms("tag")
    )
    summary = sizes.join(term_lists, "theme", "left").fillna("")
    return summary.withColumn("theme", F.nullif("theme", F.lit(_NO_THEME)))


def text_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in post text and list the most distinctive words and hashtags of each."""
    return describe_themes(assign_themes(read_tweets(spark, data_dir)))
