"""Test graph jobs against reference implementations of their algorithms."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from tagtide.operators import balance
from tagtide.operators.graph.communities import find_communities
from tagtide.operators.graph.components import label_groups
from tagtide.plans import networks
from tagtide.runtime import files
from tagtide.runtime.scratch import scratch_path
from tagtide.runtime.session import session_settings
from tagtide.sources.datasets import read_tweets
from tests.builders import (
    fold_case,
    make_df,
    load_posts,
    posts_from_texts,
    write_dataset,
)


def build_weighted_edges(posts):
    adjacency = {tag: Counter() for post in posts for tag in post["tags"]}
    for post in posts:
        for a, b in permutations(post["tags"], 2):
            adjacency[a][b] += 1
    return adjacency


def pieces(tags, adjacency):
    """Yield the connected components of the subgraph induced by ``tags``."""
    unvisited = set(tags)
    while unvisited:
        component = [unvisited.pop()]
        for tag in component:
            component += adjacency[tag].keys() & unvisited
            unvisited -= adjacency[tag].keys()
        yield set(component)


def modularity(groups, adjacency):
    total_weight = sum(neighbours.total() for neighbours in adjacency.values())
    return sum(
        sum(weight for a in group for b, weight in adjacency[a].items() if b in group)
        / total_weight
        - (sum(adjacency[a].total() for a in group) / total_weight) ** 2
        for group in groups
    )


def validate_communities(rows, adjacency):
    groups = defaultdict(set)
    for row in rows:
        groups[row.community].add(row.hashtag)
    assert sorted(row.hashtag for row in rows) == sorted(adjacency)
    assert all(row.community_size == len(groups[row.community]) for row in rows)
    for label, group in groups.items():
        assert label == min(group) and list(pieces(group, adjacency)) == [group]
    assert (
        modularity(groups.values(), adjacency)
        >= modularity(pieces(adjacency, adjacency), adjacency) - 1e-12
    )
    return groups.values()


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_core_numbers_match_reference_k_core_decomposition(spark, request, data):
    data_dir = request.getfixturevalue(data)
    adjacency = build_weighted_edges(load_posts(data_dir))
    degrees = {tag: len(neighbours) for tag, neighbours in adjacency.items()}
    expected = set()
    k = 0
    while degrees:
        tag = min(degrees, key=degrees.get)
        k = max(k, degrees.pop(tag))
        expected.add((tag, len(adjacency[tag]), k))
        for neighbour in adjacency[tag].keys() & degrees.keys():
            degrees[neighbour] -= 1
    assert set(networks.tag_core_numbers(spark, data_dir).collect()) == expected


def test_communities_are_connected_and_well_separated(spark, sample_dir):
    adjacency = build_weighted_edges(load_posts(sample_dir))
    groups = validate_communities(
        networks.tag_communities(spark, sample_dir).collect(), adjacency
    )
    assert modularity(groups, adjacency) >= 0.3


def test_communities_do_not_depend_on_partitioning(spark, odd_dir):
    def collect_communities(df):
        labels_df = label_groups(
            find_communities(networks.build_tag_graph(df), tolerance=0.05)
        )
        return sorted(
            labels_df.toDF("hashtag", "community", "community_size").collect()
        )

    expected = collect_communities(read_tweets(spark, odd_dir))
    validate_communities(expected, build_weighted_edges(load_posts(odd_dir)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_communities(read_tweets(spark, odd_dir).repartition(3)) == expected
        )


def test_communities_merge_until_modularity_gain_is_small(spark):
    texts = [f"#t{i:03} #t{(i + 1) % 120:03}" for i in range(120)]
    labels_df = label_groups(
        find_communities(networks.build_tag_graph(posts_from_texts(spark, texts)))
    )
    adjacency = build_weighted_edges(
        [{"tags": set(re.findall(r"t\d+", text))} for text in texts]
    )
    rows = labels_df.toDF("hashtag", "community", "community_size").collect()
    groups = validate_communities(rows, adjacency)
    for a, b in permutations(groups, 2):
        assert modularity([a | b], adjacency) - modularity([a, b], adjacency) <= 0.005
    assert modularity(groups, adjacency) > 0.79


def test_split_that_lowers_modularity_is_reverted(spark):
    graph = networks.build_tag_graph(
        posts_from_texts(spark, ["#aa #bb #cc", "#dd #ee", "#ff"])
    )
    sizes_df = label_groups(find_communities(graph, tolerance=10)).select(
        "least_name", "size"
    )
    assert dict(sizes_df.collect()) == {"aa": 3, "dd": 2, "ff": 1}


def test_long_chain_is_one_component(spark):
    chain = [f"#t{i:03}" for i in random.Random(1).sample(range(300), 300)]
    posts_df = posts_from_texts(spark, [*map(" ".join, pairwise(chain)), "#alone"])
    actual = Counter(row[1:] for row in networks.conversations(posts_df).collect())
    assert actual == {("t000", 300): 300, ("alone", 1): 1}


@pytest.mark.parametrize("job", [networks.tag_core_numbers, networks.tag_components])
def test_completed_iterations_clean_up_scratch_tables(spark, tmp_path, job):
    scratch_dir = scratch_path(spark).rpartition("/")[0]
    initial_count = len(files.list_names(spark, scratch_dir))
    chain = [{"text": f"#t{i} #t{i + 1}"} for i in range(30)]
    assert job(spark, write_dataset(tmp_path, tweets=chain)).count() == 31
    assert len(files.list_names(spark, scratch_dir)) - initial_count <= 5


def test_nearest_topics_count_hops_and_break_ties_alphabetically(spark):
    posts_df = posts_from_texts(
        spark, [f"#t{i} #t{i + 1}" for i in range(8)] + ["#apart"]
    )
    tracked_tags = [{"tag": "T0", "topic": "z"}, {"tag": "t8", "topic": "a"}]
    result_df = networks.find_nearest_topics(
        posts_df, make_df(spark, "tracked_tags", tracked_tags)
    )
    expected = {(f"t{i}", min(i, 8 - i), "z" if i < 4 else "a") for i in range(9)}
    assert set(result_df.collect()) == {*expected, ("apart", None, None)}


def assert_matches_exact_pagerank(spark, data_dir):
    edges = {
        (fold_case(post["user_name"]), handle)
        for post in load_posts(data_dir)
        for handle in re.findall(
            r"(?<![a-z0-9_])@([a-z0-9_]+)", fold_case(post["text"])
        )
        if post["user_name"] is not None and handle != fold_case(post["user_name"])
    }
    node_index = {
        name: i for i, name in enumerate({node for edge in edges for node in edge})
    }
    n = len(node_index)
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    in_degrees = adjacency.sum(axis=1)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15)
    )

    rows = networks.author_influence(spark, data_dir).collect()
    assert sorted(row.account for row in rows) == sorted(node_index)
    for account, mentioned_by, influence in rows:
        assert mentioned_by == in_degrees[node_index[account]]
        assert influence == pytest.approx(exact[node_index[account]], rel=0.01)


def test_influence_is_within_one_percent_of_exact_pagerank(spark, sample_dir):
    assert_matches_exact_pagerank(spark, sample_dir)


def test_influence_converges_with_rank_sink_and_hub(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(balance, "HOT_KEY_ROWS", 10)
    fans = [f"fan{i}" for i in range(40)]
    posts = [
        ("Hub", " ".join(f"@{fan}" for fan in fans)),
        ("a", "@b"),
        ("B", "@A @b"),
        (None, "@x"),
    ]
    posts += [(fan, "@a") for fan in fans[:20]]
    tweets = [{"user_name": name, "text": text} for name, text in posts]
    assert_matches_exact_pagerank(spark, write_dataset(tmp_path, tweets=tweets))
