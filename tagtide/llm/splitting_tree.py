"""Random allocation of exact block quotas to shards, in pure Spark SQL.

Shuffling all blocks and splitting the result into shards would give each shard multivariate
hypergeometric counts per source. This module samples those counts without shuffling the blocks:
the root of a binary tree holds all quotas, and each node splits its quotas between the two halves
of its shard range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.balance import spread

_LEVELS_PER_TASK = 7
_SWAP_ROUNDS = 48


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split the ``quota`` of each ``source_no`` into one quota per ``shard``.

    A source's shard quotas sum exactly to its input quota, and shard totals differ by at most one.
    ``first`` is the sum of the source's quotas in earlier shards, so the ranges are disjoint.
    """
    entries = F.sort_array(F.collect_list(F.struct("source_no", "quota")))
    nodes = quotas.agg(entries.alias("entries"), F.sum("quota").alias("total")).select(
        "total",
        F.col("entries.source_no").alias("source_no"),
        F.lit(0).alias("low"),
        F.lit(shards).alias("high"),
        F.array_repeat(F.lit(0).cast("long"), F.size("entries")).alias("first"),
        F.col("entries.quota").cast("array<long>").alias("quota"),
    )
    midpoint = F.shiftright(F.col("low") + F.col("high"), 1)
    left_capacity = _blocks_before(midpoint, shards) - _blocks_before(
        F.col("low"), shards
    )
    node_key = F.xxhash64("low", "high", F.lit(seed))
    left_quotas = multivariate_hypergeometric(F.col("quota"), left_capacity, node_key)
    left_child = F.struct(
        "low", midpoint.alias("high"), "first", F.col("drawn").alias("quota")
    )
    right_child = F.struct(
        midpoint.alias("low"),
        "high",
        F.zip_with("first", "drawn", lambda offset, drawn: offset + drawn).alias(
            "first"
        ),
        F.zip_with("quota", "drawn", lambda quota, drawn: quota - drawn).alias("quota"),
    )
    children = F.filter(
        F.array(left_child, right_child), lambda child: child["low"] < child["high"]
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_TASK == 0:
            nodes = spread(nodes)
        nodes = nodes.withColumn("drawn", left_quotas).select(
            "total", "source_no", F.inline(children)
        )
    leaves = nodes.select(
        F.col("low").alias("shard"),
        F.inline(F.arrays_zip("source_no", "first", "quota")),
    )
    return leaves.filter(F.col("quota") > 0)


def _blocks_before(shard: Column, shards: int) -> Column:
    blocks_per_shard = F.call_function("div", F.col("total"), F.lit(shards))
    remainder = F.col("total") % shards
    return shard * blocks_per_shard + F.least(shard, remainder)


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample ``draws`` items from ``counts`` without replacement and return per-category counts."""

    def make_state(
        samples: Column, remaining_draws: Column, population: Column
    ) -> Column:
        return F.struct(
            samples.alias("taken"),
            remaining_draws.alias("wanted"),
            population.alias("pool"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        # ``wanted`` lags by one category so the sampling expression appears, and runs, only once.
        samples, population = acc["taken"], acc["pool"]
        remaining_draws = acc["wanted"] - F.coalesce(
            F.try_element_at(samples, F.lit(-1)), F.lit(0)
        )
        sample = hypergeometric(
            count, population, remaining_draws, F.xxhash64(key, F.size(samples))
        )
        return make_state(
            F.concat(samples, F.array(sample)), remaining_draws, population - count
        )

    total_count = F.aggregate(
        counts, F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    initial_state = make_state(
        F.array().cast("array<long>"), draws.cast("long"), total_count
    )
    return F.aggregate(counts, initial_state, sample_category)["taken"]


def hypergeometric(
    successes: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many ``successes`` in a ``population`` occur in ``draws`` without replacement.

    Uses the Gumbel-max trick: the outcome maximising log-probability plus Gumbel noise has exactly
    this distribution, and only ratios of adjacent probabilities are needed. By Hoeffding's bound,
    the truncated tails have a total probability below 1e-21.
    """
    mean = F.round(
        successes.cast("double") * draws / F.greatest(population, F.lit(1))
    ).cast("long")
    radius = F.ceil(5 * F.sqrt(F.least(successes, draws))) + 1
    min_outcome = F.greatest(mean - radius, successes + draws - population, F.lit(0))
    max_outcome = F.least(mean + radius, successes, draws)

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def score_outcome(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, k), 12) + 0.5) / 2.0**52
        best = F.greatest(
            acc["best"], make_candidate(acc["weight"] - F.log(-F.log(uniform)), k)
        )
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return F.struct(
            (acc["weight"] + F.log(pmf_ratio)).alias("weight"), best.alias("best")
        )

    initial_state = F.struct(
        F.lit(0.0).alias("weight"),
        make_candidate(F.lit(float("-inf")), min_outcome).alias("best"),
    )
    return F.aggregate(
        F.sequence(min_outcome, max_outcome), initial_state, score_outcome
    )["best"]["outcome"]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Permute ``index`` within ``range(size)`` by the swap-or-not shuffle (Hoang et al., 2012)."""

    def apply_round(value: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - value, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("long"), apply_round
    )
