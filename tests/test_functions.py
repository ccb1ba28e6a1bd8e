"""Tests for column expressions on edge cases that affect counts. All texts are synthetic."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.functions import dates, tags, text
from tagtide.functions.numbers import percent
from tagtide.operators.mentions import count_mentions
from tagtide.plans.counting import count_unicode_tags
from tests.builders import make_df, expected_mentions, posts_from_texts


@pytest.mark.parametrize(
    ("body", "listed", "expected"),
    [
        ("Launch day #Spark", "['Spark']", "spark spark"),
        ("#spark #SPARK", None, "spark spark"),
        (None, "['Data', 'ETL_2']", "data etl_2"),
        ("no tags", "[]", ""),
        ("#Café #日本", "['Café', '日本']", "caf"),
        ("#a #A1", "['a', 'A1']", "a1 a1"),
        ("#big-data", "['big-data']", "big"),
        ("a#b2 ##dd", None, "b2 dd"),
        ("http://e.test/p#frag &#39;", None, "frag 39"),
        ("#123 #__", "[]", "123 __"),
        (None, '["json"]', ""),
        (None, "['ok', 'cut", "ok"),
        (None, "['a'bc']", ""),
        (None, None, ""),
        ("#İzmir #\N{KELVIN SIGN}elvin", None, "izmir kelvin"),
    ],
)
def test_mentions(spark, body, listed, expected):
    post_df = make_df(
        spark,
        "tweets",
        [{"text": body, "hashtags": listed, "user_description": "#bio"}],
    )
    assert post_df.select(tags.mentions()).first()[0] == expected.split()


TEXT_STRATEGY = st.none() | st.text("aB1_#'İé ,\n", max_size=25)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.fixed_dictionaries({"text": TEXT_STRATEGY, "hashtags": TEXT_STRATEGY}),
        min_size=30,
    )
)
def test_counts_match_python_reference_after_repartitioning(spark, posts):
    counts_df = count_mentions(make_df(spark, "tweets", posts).repartition(3))
    assert dict(counts_df.collect()) == Counter(
        tag for post in posts for tag in expected_mentions(post)
    )


def test_long_text_is_parsed_without_truncation(spark):
    post_df = posts_from_texts(spark, ["x" * 200_000 + " last #End"])
    mentions, words = post_df.select(tags.mentions(), text.extract_words()).first()
    assert mentions == ["end"] and words[-1] == "last"


def test_unicode_tags_require_a_boundary_and_a_letter(spark):
    posts_df = posts_from_texts(
        spark, ["#Café #ΟΔΟΣ #ab#cd a#bc &#39; #2021 𝐀#no 😷#yes ##ok #𝐀"]
    )
    actual = {
        row.hashtag: row.non_ascii for row in count_unicode_tags(posts_df).collect()
    }
    assert actual == {
        "café": True,
        "οδοσ": True,
        "ab": False,
        "yes": False,
        "ok": False,
    }


def test_extracts_words_handles_and_retweeted_author(spark):
    post_df = posts_from_texts(
        spark, ["RT @Ann_1: it's Sore,arm sore a#tag http://x.test me@mail @@bob"]
    )
    actual = post_df.select(
        text.extract_words(), text.extract_handles(), text.extract_retweeted_author()
    ).first()
    assert tuple(actual) == (["sore", "arm"], ["ann_1", "bob"], "Ann_1")


def test_date_functions_use_utc_for_pre_epoch_timestamps(spark):
    timestamp = dates.timestamp_literal(
        datetime(1969, 12, 28, 23, 59, 58, 999999, tzinfo=UTC)
    )
    date_functions = (dates.utc_day, dates.utc_week, dates.utc_text)
    actual_df = spark.range(1).select(*(func(timestamp) for func in date_functions))
    assert tuple(actual_df.first()) == (
        date(1969, 12, 28),
        date(1969, 12, 22),
        "1969-12-28 23:59:58",
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        dates.timestamp_literal(datetime(2021, 1, 1))


def test_percent_rounds_half_up(spark):
    cases = [(23, 80), (1, 2000), (1, 2001), (7, 7)]
    actual_df = spark.range(1).select(
        *(percent(F.lit(part), F.lit(total)) for part, total in cases)
    )
    assert tuple(actual_df.first()) == (28.8, 0.1, 0.0, 100.0)
