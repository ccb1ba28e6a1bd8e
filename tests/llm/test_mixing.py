"""Test mixing targets against reference water-filling, and the splitting tree's distribution."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtide.llm.jobs import source_mixture
from tagtide.llm.mixing import assign_cyclic_weights, mix_sources
from tagtide.llm.splitting_tree import (
    multivariate_hypergeometric,
    permute_index,
    split_quotas,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    random_text,
    sample_rows,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes, weights, scale, max_epochs):
    """Compute per-source targets by iteratively redistributing the excess from capped sources."""
    targets, budget, weights = (
        dict.fromkeys(sizes, 0),
        scale * sum(sizes.values()),
        dict(weights),
    )
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if shares[name] > max_epochs * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = max_epochs * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets


def assert_near_targets(report, weights, scale, max_epochs):
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in expected_targets(sizes, weights, scale, max_epochs).items():
        rows = by_source[name]
        assert all(
            (r.source_size, r.target) == (sizes[name], pytest.approx(target))
            for r in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epoch_counts = {row.taken / row.size for row in rows if row.size}
        assert epoch_counts <= set(range(max_epochs + 1)) and len(epoch_counts) <= 2


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, draws, trials = [5, 0, 3, 2], 4, 20_000
    population = F.lit(counts).cast("array<long>")
    sampled_counts = multivariate_hypergeometric(population, F.lit(draws), F.col("id"))
    outcomes = spark.range(trials).groupBy(sampled_counts).count().collect()
    assert len(outcomes) == 11
    for outcome, observed in outcomes:
        probability = math.prod(map(math.comb, counts, outcome)) / math.comb(
            sum(counts), draws
        )
        assert sum(outcome) == draws
        assert abs(observed - trials * probability) < 4.5 * math.sqrt(
            trials * probability
        )


def test_split_quotas_gives_exact_totals_balanced_shards_and_disjoint_ranges(spark):
    quotas = {1: 100_000, 2: 7, 3: 0, 4: 33_333}
    quotas_df = table(spark, quotas.items(), "source_no int, quota long")
    leaves = sorted(split_quotas(quotas_df, shards=131).collect())
    allocated = dict.fromkeys(quotas, 0)
    shard_totals = Counter()
    for shard, source_no, start, quota in leaves:
        assert start == allocated[source_no]
        allocated[source_no] += quota
        shard_totals[shard] += quota
    assert allocated == quotas
    assert (
        len(shard_totals) == 131
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )
    assert len({leaf.quota for leaf in leaves if leaf.source_no == 4}) > 20


def test_blocks_are_permuted(spark):
    indices_df = spark.range(1, 40).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted = indices_df.withColumn(
        "to", permute_index(F.col("col"), F.col("id"), F.lit(1))
    ).collect()
    assert {(row.id, row.to) for row in permuted} == {
        (row.id, row.col) for row in permuted
    }
    assert sum(row.to == row.col for row in permuted) < len(permuted) / 10


def test_handles_edge_case_documents_and_weights(spark):
    sources = ["hot"] * 6 + ["small", None, "unweighted"]
    docs = [(n, random_text(n, 1 + n % 9), sources[n % 9]) for n in range(270)]
    docs += [
        (None, None, "hot"),
        (300, " ", "blank"),
        (301, random_text(1, 20_000), "unweighted"),
    ]
    docs += [(302, "the same row", "hot")] * 40
    weights = [
        ("hot", 1.0),
        ("small", 2.0),
        ("small", 3.0),
        (None, 1.0),
        ("blank", 1.0),
    ]
    input_df = with_clashing_columns(table(spark, docs, DOCUMENT_SCHEMA)).withColumn(
        "map", F.create_map()
    )

    def build_mixture(df):
        weights_df = table(
            spark, [*weights, ("absent", 9.0)], "source string, weight double"
        )
        return mix_sources(
            df, weights_df, scale=0.05, max_epochs=2, block_words=16, shard_blocks=12
        )

    mixture = build_mixture(input_df)
    report = mixture.report().collect()
    sampled = mixture.documents().collect()
    assert len(report) == len(docs)
    assert_near_targets(report, {"hot": 1, "small": 5, None: 1, "blank": 1}, 0.05, 2)
    assert sum(len(row.document.text.split()) for row in sampled) == sum(
        row.taken for row in report
    )
    assert len({row.shard for row in sampled}) > 4
    assert_clashing_columns_kept(row.document for row in sampled)

    def get_shard_assignments(rows):
        return sorted(
            ((row.shard, row.document.doc_id) for row in rows), key=lambda row: row[0]
        )

    assert get_shard_assignments(
        build_mixture(input_df.repartition(3)).documents().collect()
    ) == get_shard_assignments(sampled)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    input_df = table(
        spark, [(name,) for name in ("b", None, "B", "é", "b", "a")], "source string"
    )
    weights = dict(assign_cyclic_weights(input_df, (3, 1, 2)).collect())
    assert weights == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}


def test_sample_report_matches_expected_targets(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    sources = sorted({source for _, _, source in docs})
    report = source_mixture(spark, sample_dir).collect()
    assert {r.doc_id: r.size for r in report} == {
        n: len(t.encode().split()) for n, t, _ in docs
    }
    assert_near_targets(
        report, {name: (3, 1, 2)[n % 3] for n, name in enumerate(sources)}, 1.5, 2
    )
