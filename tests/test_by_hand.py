"""One hand-computed test case per report, covering ties, nulls, boundaries and duplicates.

All posts and accounts are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tagtide.jobs import discover_jobs
from tagtide.schemas import POST_COLUMNS
from tests.builders import HEADER, at, write_dataset
from tests.compare import assert_same_rows

JOBS = discover_jobs()


def post(text=None, when=None, by=None, **others):
    return {"text": text, "date": when and at(when), "user_name": by, **others}


def fetch(delivery_id, fetched_at, *post_args, **others):
    return {
        "delivery_id": delivery_id,
        "fetched_at": at(fetched_at),
        **post(*post_args, **others),
    }


def counted(tag, count, when="01-01"):
    return {"hashtag": tag, "count": count, "timestamp": at(when)}


def sent(file_id, when, content):
    return {
        "file_id": file_id,
        "file_name": "f",
        "received_at": at(when),
        "content": content,
    }


def day(text):
    return at(text).date()


def case(expected, tweets=(), **tables):
    return {"tweets": list(tweets), **tables}, expected


# bb has three mentions, aa and cc two, dd one; x is too short.
FEW_POSTS = [
    post("#Bb #bb #aa", hashtags="['Bb']"),
    post("#cc #x"),
    post(hashtags="['aa', 'cc', 'dd']"),
]
# t50 ranks first and the other 50 tags tie, so the tie-breaker drops t49 from the top 50.
TAG_NAMES = [f"t{number:02}" for number in range(51)]
MANY_POSTS = [post(f"#{name}") for name in (*TAG_NAMES, "t50")]
WATCHLIST = [
    {"tag": tag, "topic": topic}
    for tag, topic in [("AA", "P"), ("aa", "P"), ("bb", "P"), ("bb", "Q"), ("zz", "R")]
]
ENGAGEMENT_POSTS = [
    post("#aa", id="10", retweets=1, favorites=2),
    post("#bb", id="10", favorites=4),
    post("#aa", id="9", retweets=4, favorites=1),
    post("#aa", id="7"),
    post("#aa", id="8", favorites=9),
    post("#aa", id="6", favorites=99, is_retweet=True),
    post("#aa", favorites=99),
]

# 2021-03-01 is a Monday.
CASES = {
    "top_hashtags": case(
        [("t50", 2), *((name, 1) for name in TAG_NAMES[:49])], MANY_POSTS
    ),
    "dashboard_bar": case(
        [("t50", 2, 1), *((TAG_NAMES[n], 1, n + 2) for n in range(19))], MANY_POSTS
    ),
    "dashboard_pie": case(
        [("t50", 2, 2 / 51), *((name, 1, 1 / 51) for name in TAG_NAMES[:49])],
        MANY_POSTS,
    ),
    "dashboard_table": case(
        [("bb", 1, 15, 93.8), ("aa", 2, 1, 6.3)], [post("#aa" + "#bb" * 15)]
    ),
    "dashboard_cloud": case(
        [("bb", 3, 1), ("aa", 2, 2 / 3), ("cc", 2, 2 / 3), ("dd", 1, 1 / 3)], FEW_POSTS
    ),
    "total_mentions": case([(4, 4, 8, 4)], FEW_POSTS),
    "tag_shares": case(
        [
            ("bb", 3, 1, 37.5, 3 / 8),
            ("aa", 2, 2, 25, 5 / 8),
            ("cc", 2, 3, 25, 7 / 8),
            ("dd", 1, 4, 12.5, 1),
        ],
        FEW_POSTS,
    ),
    "terms_buckets": case(
        [
            ("Aa", 1, 6, 2, 1),
            ("aa", 2, 6, 1, 1),
            *((TAG_NAMES[n], n + 3, 1, 1, 1) for n in range(18)),
        ],
        earlier_counts=[counted("Aa", 3), counted("Aa", 3), counted("aa", 6, "01-02")]
        + [counted(name, 1) for name in TAG_NAMES[:19]],
    ),
    "counts_rerun_repair": case(
        [("aa", 4, at("01-02 09:00:00"), 3, 16)],
        earlier_counts=[
            counted("aa", 9),
            counted("aa", 3, "01-02 09:00:00"),
            counted("aa", 4, "01-02 09:00:00"),
            counted("old", 5, "01-02 08:00:00"),
        ],
    ),
    "day_range_tag_counts": case(
        [("aa", 3, 2)],
        [post("#aa #aa", "03-01")]
        + [
            post("#aa", when)
            for when in ("02-28 23:59:59.9", "03-07 23:59:59.9", "03-08", None)
        ],
    ),
    "author_lookup": case(
        [(None, "slotwatch_qx", *[None] * 14)] * 2,
        [
            post(by=name)
            for name in ("slotwatch_qx", "Slotwatch_qx", "slotwatch_qx ", None)
        ]
        * 2,
    ),
    "tracked_tag_lookup": case(
        [("P", "aa", 2), ("P", "bb", 3), ("Q", "bb", 3), ("R", "zz", 0)],
        FEW_POSTS,
        tracked_tags=WATCHLIST,
    ),
    "tag_mentions_table": case(
        [("1", None, None, "list", 1, "bb")]
        + [("1", None, None, "text", n, "aa") for n in (1, 2)],
        [post("#x #Aa #aa", id="1", hashtags="['y', 'Bb']"), post("untagged")],
    ),
    "header_mismatches": case(
        [
            (1, 1, "id", "user_name", "moved"),
            (1, 2, "user_name", "Id", "unknown"),
            (2, 16, "is_retweet", None, "missing"),
            (3, 17, None, "", "extra"),
        ],
        export_files=[
            sent(0, "03-01", '\ufeff"id"' + HEADER[2:].replace("\n", "\r\n")),
            sent(1, "03-01", HEADER.replace("id,user_name", "user_name,Id")),
            sent(2, "03-01", HEADER.replace(",is_retweet", "")),
            sent(3, "03-01", HEADER.replace("\n", ",")),
            sent(4, "03-01", ""),
        ],
    ),
    "resent_exports": case(
        [(1, "f", at("03-02"), 2, 2), (3, "f", at("03-01"), 2, 2)],
        export_files=[
            sent(1, "03-02", "é"),
            sent(2, "03-01", "é"),
            sent(3, "03-01", "é"),
        ]
        + [sent(4, "03-01", "É"), sent(5, "03-01", ""), sent(6, "03-01", "")],
    ),
    "column_profile": case(
        [(None, "text", 4, 1, 2, 2)]
        + [(None, name, 4, 4, 0, None) for name in POST_COLUMNS if name != "text"],
        [post("😷é"), post("😷é"), post(""), post()],
    ),
    "repeated_id_report": case(
        [("1", 3, 2, 5, 3)],
        [post("#aa #bb", id="1")] * 2
        + [post("#aa", id="1"), post(id="2"), post(), post()],
    ),
    "feed_lateness": case(
        [(day("03-02"), 4, 1, 2, 1, 86401, 86401)],
        tweet_feed=[
            fetch(1, "03-02 12:00:00", when="03-02 12:00:00.5", id="early"),
            fetch(2, "03-02 12:00:00.9", when="03-02 11:00:00", id="an hour"),
            fetch(3, "03-02 12:00:00", when="03-01 12:00:00", id="a day"),
            fetch(4, "03-02 12:00:01", when="03-01 12:00:00", id="longer"),
            fetch(5, "03-09", when="03-01", id="early"),
            fetch(6, "03-02", id="undated"),
            fetch(7, "03-02", when="03-01", id="undated"),
        ],
    ),
    "unread_tag_lists": case(
        [
            (None, None, "['cu", "cut_off"),
            (None, None, '["aa"]', "double_quotes"),
            (None, None, "['Café']", "non_ascii"),
            (None, None, "['x']", "unusable_items"),
        ],
        [
            post(hashtags=h)
            for h in ("['cu", '["aa"]', "['Café']", "['x']", "['ok']", "[]", None)
        ],
    ),
    "daily_top_tags": case(
        [(day("03-01"), TAG_NAMES[n], n + 1, 1, 1 / 11) for n in range(10)]
        + [(day("03-02"), "t10", 1, 1, 1)],
        [post(f"#{name}", "03-01 23:59:59.9") for name in TAG_NAMES[:11]]
        + [post("#t10", "03-02"), post("#t10")],
    ),
    "trending_tags": case(
        [
            (day("03-08"), "aa", 12, 4, 13 / 5),
            (day("03-09"), "bb", 10, 12 / 7, 11 / (19 / 7)),
        ],
        [
            post("#aa" * 28 + "#bb" * 29, "03-01"),
            post("#early" * 50, "03-07"),
            post("#aa #bb" * 12 + "#few" * 9, "03-08"),
            post("#bb" * 10, "03-09"),
        ],
    ),
    "top_tag_daily_series": case(
        [("aa", day(f"03-0{n}"), 7 * (n == 1), 7, 7 / n) for n in range(1, 8)]
        + [("aa", day("03-08"), 0, 7, 0)],
        [post("#aa" * 7, "03-01"), post("untagged", "03-08"), post("#aa")],
    ),
    "tag_lifecycle": case(
        [("aa", at("02-26"), at("03-02"), 4, day("02-28"), 2, 3)],
        [
            post("#aa", d)
            for d in ("02-26", "02-28", "02-28", "03-01", "03-02", "03-02", None)
        ],
    ),
    "run_rank_changes": case(
        [
            ("t49", 6, 1, 1, 51, "left"),
            ("t50", 6, 2, 2, 1, "stayed"),
            ("gone", 1, None, 3, None, "left"),
            *((TAG_NAMES[n], None, 1, None, n + 2, "entered") for n in range(49)),
        ],
        MANY_POSTS,
        earlier_counts=[counted("t00", 9)]
        + [
            counted(*row, "01-02")
            for row in [("t49", 3), ("t49", 3), ("t50", 6), ("gone", 1)]
        ],
    ),
    "topic_share_of_voice": case(
        [
            (day("03-01"), "P", 2, 1, 2 / 3),
            (day("03-01"), "Q", 1, 1, 1 / 3),
            (day("03-08"), "P", 1, 1, 1),
        ],
        [
            post("#aa #bb", "03-01", "ann"),
            post("#aa", "03-07 23:59:59"),
            post("#aa", "03-08", "ann"),
            post("#aa"),
        ],
        tracked_tags=WATCHLIST,
    ),
    "mentions_cube": case(
        [(grouping_id, None, "web", None, 1, 2, 1) for grouping_id in (0, 1, 4, 5)]
        + [(grouping_id, None, None, None, 1, 0, 0) for grouping_id in (0, 1, 4, 5)]
        + [(grouping_id, None, None, None, 2, 2, 1) for grouping_id in (2, 3, 6, 7)],
        [post("#aa #aa", source="web"), post()],
    ),
    "tag_pairs": case(
        [("aa", "bb", 2, 3, 2, 2 * 4 / (3 * 2))],
        map(post, ["#bb #aa #aa", "#aa #bb #cc", "#aa", "#dd", "untagged"]),
    ),
    "related_tags": case(
        [("hub", TAG_NAMES[n], n + 1, 2, 2 / 13) for n in range(5)]
        + [(name, "hub", 1, 2, 2 / 13) for name in TAG_NAMES[:6]],
        [post(f"#hub #{name}") for name in (*TAG_NAMES[:6], *TAG_NAMES[:7])],
    ),
    "frequent_tag_sets": case(
        [
            ("aa,bb", 2, 9, 0.9),
            ("aa,cc", 2, 5, 0.5),
            ("bb,cc", 2, 5, 0.5),
            ("aa,bb,cc", 3, 5, 0.5),
        ],
        map(post, ["#cc #bb #aa"] * 5 + ["#aa #bb #dd"] * 4 + ["#dd", "untagged"]),
    ),
    "tag_context_words": case(
        [("aa", "arm", 1, 5, 1), ("aa", "sore", 2, 5, 1), ("aa", "dose", 3, 5, 5 / 6)],
        [post("#aa Sore-arm arm dose of @ann http://web.test r&amp;d")] * 5
        + [post("#aa rare")] * 4
        + [post("dose")],
    ),
    "tag_engagement": case(
        [("aa", 4, 5, 14, 2.5), ("bb", 1, 1, 4, 4)], ENGAGEMENT_POSTS
    ),
    "top_posts_per_tag": case(
        [("aa", "8", 1, 9), ("aa", "10", 2, 5), ("aa", "9", 3, 5), ("bb", "10", 1, 5)],
        ENGAGEMENT_POSTS,
    ),
    "tag_reach": case(
        [("aa", 2, 1, 70)],
        [post("#aa", by="ann", user_followers=5, user_verified=False)] * 2
        + [post(by="ann", user_followers=70, user_verified=True), post("#aa", by="Ann")]
        + [post("#aa", user_followers=999)],
    ),
    "location_top_tags": case(
        [("iσ", "dd", 1, 2), ("iσ", "aa", 2, 1), ("iσ", "bb", 3, 1)],
        [
            post("#aa #bb #cc #cc #dd", by="ann", user_location=" İΣ "),
            post("#dd", by="bob", user_location="iσ"),
            post("#cc", user_location="iσ"),
            post("#aa", by="ann", user_location="  "),
        ],
    ),
    "tag_author_concentration": case(
        [("aa", 5, 3, "Zed", 3, (4 + 4 + 1) / 25)],
        [post("#aa", by=name) for name in ("ann", "ann", "Zed", "Zed", "bob", None)],
    ),
    "top_tag_audience_overlap": case(
        [("aa", "bb", 1, 1 / 2), ("aa", "cc", 0, 0), ("bb", "cc", 0, 0)],
        [post("#aa", by="ann"), post("#bb", by="ann"), post("#bb", by="bob")] * 2
        + [post("#cc", by="Ann"), post("#aa #cc #dd")],
    ),
    "tag_author_retention": case(
        [
            ("aa", day("03-01"), 0, 2, 1),
            ("aa", day("03-01"), 2, 1, 0.5),
            ("aa", day("03-08"), 0, 1, 1),
        ],
        [
            post("#aa", "03-01", "ann"),
            post("#aa", "03-07 23:59:59", "bob"),
            post("#aa", "03-15", "bob"),
            post("#aa", "03-16", "bob"),
            post("#aa", "03-08", "cy"),
            post("#aa", "03-08"),
        ],
    ),
    "tag_post_counts": case(
        [("aa", 3, 6, 2)], [post("#aa", id="1", hashtags="['aa']"), post("#aa")] * 2
    ),
    "tag_source_agreement": case(
        [
            ("aa", 1, 1, 0, 1, 1),
            ("bb", 1, 2, 1, 0, 0),
            ("cc", 1, 1, 0, 1, 1),
            ("dd", 1, 0, 0, 1, 0),
        ],
        FEW_POSTS,
    ),
    "tag_spelling_variants": case(
        [("abcdx", 1, "abcde", 10), ("abcdee", 1, "abcde", 10)],
        [post("#abcde #abcdf" * 10 + "#abcdx #abcdee #abcd #bacde #abcdy #abcdy")],
    ),
    "author_tag_profiles": case(
        [("ann", 5, 5, 4, "dd,aa,bb", 2, 20.25), ("bob", 1, 0, 0, None, 0, None)],
        [
            post("#dd #dd #cc #bb #aa", by="ann"),
            post(when="03-01 23:59:50", by="ann"),
            post(when="03-02", by="ann"),
            post(when="03-02", by="ann"),
            post(when="03-02 00:00:30.5", by="ann"),
            post(by="bob"),
            post("#aa"),
        ],
    ),
    "author_profile_history": case(
        [
            ("ann", 1, None, None, None, at("03-01"), at("03-03")),
            ("ann", 2, "b", None, None, at("03-03"), at("03-04")),
            ("ann", 3, None, None, None, at("03-04"), None),
        ],
        [
            post(when=when, by="ann")
            for when in ("03-01", "03-02", "03-03", "03-04", None)
        ]
        + [
            post(when="03-03", by="ann", user_location=location)
            for location in ("Z", "b")
        ],
    ),
    "coordinated_authors": case(
        [("ann", "bob", 2, at("03-01"), at("03-02 00:01:00"))],
        [
            post("#aa #bb #cc", "03-01", "ann"),
            post("#cc #bb #aa", "03-01 00:01:00", "bob"),
            post("#aa #bb #cc", "03-01 00:02:00.1", "cy"),
            post("#aa #bb #cc", "03-01", "cy", is_retweet=True),
            post("#aa #bb #dd", "03-02 00:01:00", "ann"),
            post("#aa #bb #dd", "03-02", "bob"),
            post("#aa #bb #dd", "03-02", "cy"),
        ],
    ),
    "tag_adoption_cascades": case(
        [("aa", "ann", at("03-01"), 3, 2)],
        [
            post("#aa", "03-01", "ann"),
            post("RT @ann: #aa", "03-01", "same_time"),
            post("RT @ann: #aa", "03-02", "bob"),
            post("RT @bob: #aa", "03-03", "cy"),
            post("RT @cy: #aa", "03-04", "dee"),
            post("RT @bob: #aa", "03-04", "dee"),
            post("RT @Ann: #aa", "03-04", "other_case"),
        ],
    ),
    "stream_new_tags": case(
        [("new", at("03-01"), None, "late")],
        [post("#old")],
        tweet_feed=[
            fetch(1, "03-02", "#new #old", "03-02", "prompt"),
            fetch(3, "03-08", "#new", "03-01", "tied"),
            fetch(2, "03-09", "#new", "03-01", "late"),
            fetch(0, "03-09", "#new #undated"),
        ],
    ),
    "stream_sliding_tag_counts": case(
        [
            (at(f"03-01 09:{minute}:00"), at(f"03-01 10:{minute}:00"), "aa", 2)
            for minute in ("00", "15", "30", "45")
        ],
        tweet_feed=[fetch(1, "03-01 10:45:00", "#aa", "03-01 09:45:00", id="1")] * 2
        + [
            fetch(2, "03-01 10:00:00", "#aa", "03-01 09:59:59.9", id="1"),
            fetch(3, "03-01 10:45:00.1", "#aa", "03-01 09:45:00"),
            fetch(4, "03-01", "#aa"),
        ],
    ),
    "stream_topic_engagement": case(
        [("P", 2, 1, 3), ("Q", 1, 0, 3), ("R", 0, 0, 0)],
        tweet_feed=[
            fetch(1, "03-02", "#zz", id="1", favorites=50),
            fetch(2, "03-02", "#aa #bb", id="1", favorites=3),
            fetch(9, "03-01", "#zz", id="1", favorites=70),
            fetch(3, "03-01", "#aa", id="2", retweets=1),
            fetch(4, "03-01", "#aa", id="3", favorites=9),
            fetch(5, "03-02", "#aa", id="3", is_retweet=True),
            fetch(6, "03-01", "#aa", favorites=9),
        ],
        tracked_tags=WATCHLIST,
    ),
    "stream_retweet_links": case(
        [("at once", "first", 0), ("a day on", "first", 86400)],
        tweet_feed=[
            fetch(9, "03-09", "hello", "03-01", "ann", id="first", is_retweet=False),
            fetch(1, "03-03", "RT @ann: hello", "03-01", id="at once", is_retweet=True),
            fetch(
                2, "03-03", "RT @ann: hello", "03-02", id="a day on", is_retweet=True
            ),
            fetch(
                3,
                "03-03",
                "RT @ann: hello",
                "03-02 00:00:00.1",
                id="late",
                is_retweet=True,
            ),
            fetch(
                4,
                "03-03",
                "RT @ann: hello",
                "02-28 23:59:59",
                id="early",
                is_retweet=True,
            ),
            fetch(5, "03-03", "RT @ann: hell", "03-01", id="cut", is_retweet=True),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by job name."""

    def run_job(name, data_dir):
        return JOBS[name](
            spark.newSession(), write_dataset(data_dir, **CASES[name][0])
        ).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_rows(results, name):
    actual = results[name].result()
    expected = [
        dict(zip(actual.column_names, row, strict=True)) for row in CASES[name][1]
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
