"""Test models against simple baselines on held-out posts, and on edge-case rows."""

import math
import random
import string
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.models import (
    automation,
    embeddings,
    forecast,
    likes,
    recommendations,
    segments,
    themes,
    topics,
)
from tagtide.models.holdout import CUTOFF
from tagtide.runtime.scratch import materialize
from tagtide.sources.datasets import read_account_labels, read_tracked_tags, read_tweets
from tests.builders import at, fold_case, make_df, load_posts, posts_from_texts

VOCABULARIES = {
    "sea": "wave tide shore sail salt gull reef dock".split(),
    "farm": "barn plough wheat sheep field hay goat seed".split(),
    "sky": "cloud star moon wind rain comet storm dawn".split(),
}


def split(data_dir):
    dated = [post for post in load_posts(data_dir) if post["date"]]
    return [p for p in dated if p["date"] < CUTOFF], [
        p for p in dated if p["date"] >= CUTOFF
    ]


def nearest_tags(embeddings_df, hashtags, k):
    """Return (tag, neighbour) pairs for the ``k`` nearest neighbours of each of ``hashtags``."""
    names, vectors = zip(*embeddings_df.select("hashtag", "vector").collect())
    similarity = (
        np.array([vectors[names.index(tag)] for tag in hashtags]) @ np.array(vectors).T
    )
    ranked = ([names[i] for i in np.argsort(-row)[: k + 1]] for row in similarity)
    return {
        (tag, other)
        for tag, row in zip(hashtags, ranked)
        for other in row
        if other != tag
    }


@pytest.fixture(scope="module")
def themed_posts(spark):
    """Build posts for three themes, each with its own words and two tags that never co-occur."""
    rng = random.Random(3)
    texts = [
        " ".join(
            [*rng.sample(words, 4), "the", rng.choice([f"#{name}", f"#{name}_too", ""])]
        )
        for name, words in VOCABULARIES.items()
        for _ in range(150)
    ]
    return posts_from_texts(spark, [*texts, None, "", "#lonely"])


@pytest.mark.parametrize(("data", "margin"), [("sample_dir", 0.1), ("odd_dir", None)])
def test_topic_classifier_beats_majority_class_baseline(spark, request, data, margin):
    data_dir = request.getfixturevalue(data)
    tracked_tags = read_tracked_tags(spark, data_dir).collect()

    def get_label(post):
        matched_topics = {
            topic for tag, topic in tracked_tags if fold_case(tag) in post["tags"]
        }
        return matched_topics.pop() if len(matched_topics) == 1 else None

    train_posts, test_posts = split(data_dir)
    class_counts = Counter(filter(None, map(get_label, train_posts)))
    rows = topics.topic_classifier(spark, data_dir).collect()
    expected = Counter(
        (post["id"], post["text"], get_label(post)) for post in test_posts
    )
    assert Counter((row.id, row.text, row.known_topic) for row in rows) == expected
    assert {row.predicted_topic for row in rows} <= set(class_counts)
    if margin:
        labelled = [row for row in rows if row.known_topic]
        baseline = np.mean(
            [row.known_topic == class_counts.most_common(1)[0][0] for row in labelled]
        )
        accuracy = np.mean([row.known_topic == row.predicted_topic for row in labelled])
        assert accuracy > baseline + margin


def test_engagement_model_beats_mean_baseline(spark, sample_dir):
    def get_targets(posts):
        like_counts = [post["favorites"] for post in posts if not post["is_retweet"]]
        return [math.log1p(count) for count in like_counts if count is not None]

    y_train, y_test = map(get_targets, split(sample_dir))
    rows = likes.engagement_model(spark, sample_dir).collect()
    assert sorted(row.actual for row in rows) == pytest.approx(sorted(y_test))
    error = np.linalg.norm([row.predicted - row.actual for row in rows])
    assert error <= 0.9 * np.linalg.norm(np.array(y_test) - np.mean(y_train))


def test_predict_likes_does_not_leak_holdout_engagement(spark, odd_dir):
    posts_df = read_tweets(spark, odd_dir)
    scale = F.when(F.col("date") >= CUTOFF, 50).otherwise(1)
    scaled_df = posts_df.withColumns(
        {name: F.col(name) * scale for name in ("favorites", "retweets")}
    )
    original, perturbed = (
        sorted(row.predicted for row in likes.predict_likes(df, CUTOFF).collect())
        for df in (posts_df, scaled_df)
    )
    assert original == pytest.approx(perturbed) and all(
        0 <= value < math.inf for value in original
    )


@pytest.mark.parametrize(
    ("days", "expected"), [(["03-20"], 0), (["03-01", "03-20"], math.log(5))]
)
def test_predict_likes_with_zero_or_one_training_row(spark, days, expected):
    posts_df = make_df(
        spark, "tweets", [{"date": at(day), "favorites": 4} for day in days]
    )
    assert likes.predict_likes(posts_df, CUTOFF).first().predicted == pytest.approx(
        expected
    )


def test_second_tag_affects_predicted_likes(spark):
    likes_by_text = {"#aa #up": 99, "#aa #dn": 0}
    rows = [
        {"date": at("03-01"), "text": t, "favorites": n}
        for t, n in likes_by_text.items()
    ] * 40
    rows += [
        {"id": text, "date": at("03-22"), "text": text, "favorites": 0}
        for text in likes_by_text
    ]
    result_df = likes.predict_likes(make_df(spark, "tweets", rows), CUTOFF).select(
        "id", "predicted"
    )
    predictions = dict(result_df.collect())
    assert predictions["#aa #up"] > predictions["#aa #dn"] + 1


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train = defaultdict(Counter)
    holdout = defaultdict(Counter)
    for history, posts in zip((train, holdout), split(data_dir)):
        for post in posts:
            if post["user_name"] is not None and post["tags"]:
                history[post["user_name"]].update(post["tags"])
    popularity = Counter(tag for tags in train.values() for tag in tags)
    cohort = {
        a: max(tags, key=lambda t: (tags[t], popularity[t], t))
        for a, tags in train.items()
    }
    cohort_counts = Counter(
        (cohort[author], tag) for author, tags in train.items() for tag in tags
    )

    def recommend(author, score_fn):
        return sorted(
            popularity.keys() - train[author].keys(),
            key=lambda tag: (-score_fn(tag), tag),
        )[:10]

    def make_scorer(author):
        prior = recommendations.PRIOR_AUTHORS
        return lambda tag: cohort_counts[cohort[author], tag] + popularity[
            tag
        ] * prior / len(train)

    recommended = defaultdict(list)
    for row in sorted(recommendations.tag_recommendations(spark, data_dir).collect()):
        recommended[row.user_name].append(row.hashtag)
    assert all(
        recommended[author] == recommend(author, make_scorer(author))
        for author in train
    )
    assert recommended.keys() == train.keys()
    hits = sum(tag in holdout[a] for a in train for tag in recommended[a])
    assert hits >= 0.95 * sum(
        tag in holdout[a] for a in train for tag in recommend(a, popularity.get)
    )


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    posts = [post for post in load_posts(sample_dir) if post["date"]]
    daily = Counter(
        (tag, post["date"].date()) for post in posts for tag in post["mentions"]
    )
    train_counts = Counter(
        tag for post in posts if post["date"] < at("03-22") for tag in post["mentions"]
    )
    rows = forecast.tag_volume_forecast(spark, sample_dir).collect()
    top_tags = sorted(train_counts, key=lambda tag: (-train_counts[tag], tag))[:50]
    assert Counter(row.hashtag for row in rows) == dict.fromkeys(top_tags, 7)
    assert all(row.actual == daily[row.hashtag, row.tweet_day] for row in rows)
    assert all(row.forecast >= 0 for row in rows)
    baseline_error = sum(
        abs(row.actual - daily[row.hashtag, date(2021, 3, 21)]) for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < baseline_error


def test_forecast_does_not_leak_future_data(spark):
    rows = [
        {"date": at("03-21"), "text": "#ab #ab"},
        {"date": at("03-23"), "text": "#ab #cd" * 9},
    ]
    result_df = forecast.forecast_mentions(
        make_df(spark, "tweets", rows), *forecast.FORECAST_WEEK
    )
    assert result_df.select("hashtag", "forecast").collect() == [("ab", 2.0)] * 7


def test_weekday_seasonality_uses_full_history(spark):
    # One mention a day for 30 weeks, and 30 more on the very first day, a Monday.
    rows = [
        {"date": at("03-22") - timedelta(lag), "text": "#ab"} for lag in range(1, 211)
    ]
    posts_df = make_df(spark, "tweets", rows + rows[-1:] * 30)
    result_df = forecast.forecast_mentions(posts_df, *forecast.FORECAST_WEEK).orderBy(
        "tweet_day"
    )
    assert [row.forecast for row in result_df.collect()] == [2, 1, 1, 1, 1, 1, 1]


def test_segments_are_compact_converged_and_deterministic(spark, sample_dir):
    posts_by_author = defaultdict(list)
    for post in load_posts(sample_dir):
        posts_by_author[post["user_name"]].append(post)
    posts_by_author.pop(None, None)
    rows = sorted(segments.author_segments(spark, sample_dir).collect())
    assert [row[:5] for row in rows] == [
        (
            author,
            len(posts),
            len(set().union(*(post["tags"] for post in posts))),
            max(post["user_followers"] or 0 for post in posts),
            max(post["favorites"] or 0 for post in posts),
        )
        for author, posts in sorted(posts_by_author.items())
    ]
    points, labels = np.log1p([row[1:5] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(8)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    repartitioned_df = read_tweets(spark, sample_dir).repartition(5)
    assert sorted(segments.segment_authors(repartitioned_df).collect()) == rows


def test_identical_authors_share_one_segment(spark):
    posts_df = make_df(
        spark, "tweets", [{"user_name": name, "favorites": -1} for name in "abc"]
    )
    assert {row[1:] for row in segments.segment_authors(posts_df).collect()} == {
        (1, 0, 0, 0, 0)
    }


def test_two_distinct_author_profiles_produce_two_segments(spark):
    posts_df = make_df(spark, "tweets", [{"user_name": name} for name in "abcc"])
    labels = dict(
        segments.segment_authors(posts_df).select("user_name", "segment").collect()
    )
    assert labels["a"] == labels["b"] != labels["c"]


def test_embeddings_match_tags_that_never_cooccur(themed_posts):
    profiles = embeddings.build_tag_profiles(themed_posts)
    embeddings_df = embeddings.embed_tags(profiles)
    norms = {row.hashtag: np.linalg.norm(row.vector) for row in embeddings_df.collect()}
    assert norms.pop("lonely") == 0 and list(norms.values()) == pytest.approx([1] * 6)
    synonyms_df = embeddings.find_synonyms(
        profiles, [*VOCABULARIES, "lonely", "none"], k=1
    )
    assert dict(synonyms_df.select("hashtag", "synonym").collect()) == {
        name: f"{name}_too" for name in VOCABULARIES
    }


def test_nearest_tracked_tag_usually_has_same_brand(spark, sample_dir):
    brand = {
        fold_case(tag): topic
        for tag, topic in read_tracked_tags(spark, sample_dir).collect()
    }
    rows = [
        r
        for r in embeddings.tag_embeddings(spark, sample_dir).collect()
        if r.hashtag in brand
    ]
    vectors = np.array([r.vector for r in rows])
    labels = np.array([brand[r.hashtag] for r in rows])
    nearest = (vectors @ vectors.T - 2 * np.eye(len(rows))).argmax(axis=1)
    assert (labels[nearest] == labels).mean() > 0.6


def test_synonyms_never_cooccur(spark, sample_dir):
    posts = load_posts(sample_dir)
    rows = embeddings.tag_synonyms(spark, sample_dir).collect()
    assert len(rows) == 250
    assert not any(
        {row.hashtag, row.synonym} <= post["tags"] for row in rows for post in posts
    )


def test_synthetic_synonyms_rank_first_among_thousands_even_when_rare(spark):
    rng = random.Random(8)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(2000)
    ]

    def make_texts(tag, words, count):
        return [" ".join([f"#{tag}", *rng.sample(words, 6)]) for _ in range(count)]

    texts = [
        t
        for n in range(3000)
        for t in make_texts(f"other{n}", vocabulary, rng.randint(1, 8))
    ]
    synonym_counts = {"rare": 1, "small": 3, "large": 40}
    for name, count in synonym_counts.items():
        words = rng.sample(vocabulary, 12)
        texts += make_texts(name, words, 40) + make_texts(f"{name}_too", words, count)
    profiles = embeddings.build_tag_profiles(posts_from_texts(spark, texts))
    expected = {name: f"{name}_too" for name in synonym_counts}
    result_df = embeddings.find_synonyms(profiles, synonym_counts, k=1).select(
        "hashtag", "synonym"
    )
    assert dict(result_df.collect()) == expected
    assert nearest_tags(embeddings.embed_tags(profiles), synonym_counts, 1) == set(
        expected.items()
    )


def test_top_tag_neighbours_are_stable_across_seeds(spark, sample_dir):
    profiles = embeddings.build_tag_profiles(read_tweets(spark, sample_dir))
    counts = Counter(tag for post in load_posts(sample_dir) for tag in post["mentions"])
    top_tags = [tag for tag, _ in counts.most_common(50)]
    first, second = (
        nearest_tags(embeddings.embed_tags(profiles, seed=s), top_tags, 5)
        for s in (1, 2)
    )
    assert len(first & second) >= 0.8 * len(first)


def test_themes_cover_all_sample_rows(spark, sample_dir):
    rows = themes.text_themes(spark, sample_dir).collect()
    posts = load_posts(sample_dir)
    assert {row.theme for row in rows} == {None, *range(12)}
    assert sum(row.tweet_rows for row in rows) == len(posts)
    assert sum(row.untagged_rows for row in rows) == sum(
        not post["tags"] for post in posts
    )
    assert max(row.share for row in rows) < 0.5


def test_theme_fit_stops_when_likelihood_converges(themed_posts, monkeypatch):
    original_totals, likelihoods = themes._totals, []

    def totals_spy(counts, k):
        result = original_totals(counts, k)
        likelihoods.append(result[1] / result[0].sum())
        return result

    monkeypatch.setattr(themes, "_totals", totals_spy)
    themes.assign_themes(themed_posts, k=3, tolerance=1e-3)
    loose_tolerance_iterations = len(likelihoods)
    themes.assign_themes(themed_posts, k=3, tolerance=1e-7)
    assert len(likelihoods) - loose_tolerance_iterations > loose_tolerance_iterations
    assert likelihoods[-1] == pytest.approx(likelihoods[-2], abs=1e-3)


def test_automation_scores_rank_labelled_bots_higher(spark, sample_dir):
    scores_df = automation.automated_author_scores(spark, sample_dir)
    labelled = scores_df.join(
        read_account_labels(spark, sample_dir), "user_name"
    ).collect()
    pos, neg = (
        [row.score for row in labelled if row.is_automated is v] for v in (True, False)
    )
    assert all(0 <= score <= 1 for score in pos + neg)
    assert np.mean(np.sign(np.subtract.outer(pos, neg)) / 2 + 0.5) > 0.6


def test_discounting_never_increases_counts_or_drops_tags(spark, sample_dir):
    counts = Counter(tag for post in load_posts(sample_dir) for tag in post["mentions"])
    discounted_df = automation.discounted_tag_counts(spark, sample_dir)
    rows = discounted_df.collect()
    assert {row.hashtag: row["count"] for row in rows} == counts
    assert all(0 < row.discounted_count <= row["count"] for row in rows)
    assert not any("tweets.parquet" in path for path in discounted_df.inputFiles())


def test_recovers_synthetic_themes_including_untagged_posts(themed_posts):
    rows = themes.describe_themes(
        themes.assign_themes(themed_posts, k=3), terms=8
    ).collect()
    (unassigned,) = (row for row in rows if row.theme is None)
    assert (unassigned.tweet_rows, unassigned.top_words, unassigned.top_tags) == (
        3,
        "",
        "lonely",
    )
    rows.remove(unassigned)
    actual = {
        frozenset(row.top_tags.split(",")): set(row.top_words.split(","))
        for row in rows
    }
    assert actual == {
        frozenset([n, f"{n}_too"]): set(words) for n, words in VOCABULARIES.items()
    }
    assert all(row.tweet_rows == 150 and row.untagged_rows > 30 for row in rows)


def test_account_posting_at_fixed_intervals_scores_high_and_is_discounted(spark):
    rng = random.Random(2)
    start = at("03-01")
    bot_post = {"user_name": "bot", "source": "own", "text": "#ad"}
    rows = [{**bot_post, "date": start + timedelta(minutes=30 * i)} for i in range(200)]
    rows += [
        {
            "user_name": f"person{i % 5}",
            "date": start
            + timedelta(days=rng.randrange(60), hours=rng.uniform(18, 22)),
            "source": "phone",
            "text": f"#topic{rng.randrange(9)}",
        }
        for i in range(200)
    ]
    posts_df = make_df(
        spark, "tweets", [*rows, {"user_name": "quiet"}, {"text": "#nobody"}]
    )
    features = automation.extract_posting_features(posts_df)
    scores_df = materialize(automation.score_authors(features))
    scores = dict(scores_df.select("user_name", "score").collect())
    assert (
        scores.pop("bot") > 0.85 and scores["quiet"] == 0 and max(scores.values()) < 0.3
    )
    counts = {
        row[0]: row[1:]
        for row in automation.discount_counts(features, scores_df).collect()
    }
    assert (
        counts["ad"][0] == 200 and counts["ad"][1] < 30 and counts["nobody"] == (1, 1)
    )
