"""Small edge-case input tables. All accounts, posts and data errors are synthetic."""

import csv
import random
from datetime import timedelta

from tagtide.schemas import POST_COLUMNS
from tests.builders import HEADER, at, csv_fields, csv_record

AUTHORS = ["slotwatch_qx"] * 4 + [
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "",
    " pad ",
    "Σας",
    "😷",
    "ｱ",
]
TAGS = ["Zorvexa"] * 6 + [
    "quill",
    "QUILL",
    "brel",
    "jabday",
    "007",
    "null",
    "hashtag",
    "__",
    "x",
]
EDGE_CASE_TAGS = [
    "Café",
    "İzmir",
    "big-data",
    "ΟΔΟΣ",
    "日本",
    "2021",
    "Kelvin",
    "long" * 30,
]
WORDS = [
    "clinic",
    "queue",
    "dose",
    "sore,arm",
    '"today"',
    "back\\",
    "&#39;",
    "a#b2",
    "𝐀#glued",
]
LINKS = ["@ann", "@Bob", "me@cy", "http://e.test/p#frag", "\n", "\n\n", "\t"]
DAYS = ["02-20", "02-28", "03-01", "03-02", "03-07", "03-08", "03-21", "03-22"]
SECONDS = [
    0,
    0,
    0.25,
    59.5,
    60,
    60.25,
    120,
    1800,
    3599,
    3600,
    3600.5,
    5400.5,
    86399.999999,
]
ACCOUNT_LABELS = [
    ("ann", True),
    ("ann", False),
    ("", True),
    (None, True),
    ("bob", None),
    ("CY", True),
]
BAD_VALUES = {
    "user_created": [
        "2021",
        "2021-02-30 10:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01T10:00:00",
    ],
    "user_followers": [
        "12k",
        "+5",
        " 5",
        "5\n",
        "3.5",
        "9223372036854775808",
        "-",
        "٣",
    ],
    "is_retweet": ["yes", "true", "1"],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicate rows and IDs, ties, boundary times and tag-heavy posts."""
    rng = random.Random(seed)
    tweets = [_random_post(rng) for _ in range(400)]
    tweets += [_random_retweet(rng, rng.choice(tweets)) for _ in range(60)]
    tweets += [
        {**_random_post(rng), "id": "copied", "text": "#zorvexa #quill #brel clinic"}
    ] * 80
    misspelt_tags = [
        "zorvex",
        "zorvexaa",
        "xorvexa",
        "zorevxa",
        "long" * 29,
        "long" * 30 + "s",
    ]
    tweets += [{"text": f"#{tag}"} for tag in misspelt_tags] + [{}, {}]
    many_tags_text = " ".join(f"#w{i}" for i in range(70))
    tweets += [
        {"user_name": "ann", "text": f"{many_tags_text} {last_tag}"}
        for last_tag in ("#brel", "#w_")
    ]
    tweets += [
        {
            "user_name": f"u{i}",
            "date": at(f"03-01 10:{i:02}:00"),
            "text": f"RT @u{i - 1}: #ab",
        }
        for i in range(9)
    ]
    tweets += [
        {**_random_post(rng), "text": f"#zorvexa #quill #ring{i % 2}", "hashtags": None}
        for i in range(60)
    ]
    return {
        "tweets": tweets,
        "tweet_feed": _random_feed(rng),
        "export_files": _random_exports(rng),
        "earlier_counts": [
            {"hashtag": tag, "count": rng.randint(1, 5), "timestamp": at(run_time)}
            for run_time in ("01-01", "01-03 10:00:00", "01-03 11:00:00")
            for tag in rng.choices([*TAGS, *(f"old{i}" for i in range(70))], k=120)
        ],
        "account_labels": [
            {
                "label_id": i,
                "user_name": name,
                "is_automated": is_automated,
                "labelled_at": at("04-01"),
            }
            for i, (name, is_automated) in enumerate(ACCOUNT_LABELS)
        ],
        "tracked_tags": [
            {"tag": tag, "topic": topic}
            for tag, topic in [
                ("Zorvexa", "zorvexa"),
                ("zorvexa", "zorvexa"),
                ("JabDay", "zorvexa"),
                ("JabDay", "Quill"),
                ("İzmir", "Quill"),
                ("Unused", "silent"),
            ]
        ],
    }


def _random_post(rng: random.Random) -> dict:
    tags = rng.choices(TAGS, k=rng.randint(0, 4)) + rng.sample(
        EDGE_CASE_TAGS, rng.randint(0, 1)
    )
    tokens = [f"#{tag}" for tag in tags] + rng.sample(WORDS + LINKS, 2)
    post = {
        "id": str(rng.randint(1, 500)),
        "user_name": rng.choice(AUTHORS),
        "user_location": rng.choice(["Rog"] * 8 + [" ROG ", "\tRog", "", "  ", "İSΣ"]),
        "user_description": rng.choice(["#bio"] * 8 + ['says "hi"\n😷', ""]),
        "user_created": at("01-01").replace(year=rng.choice([1969, 1970, 2015])),
        "user_followers": rng.choice([-3, 0, 10, 5000, 2**40]),
        "user_friends": rng.randint(0, 9),
        "user_favourites": rng.choice([0, 2**63 - 1, -(2**63)]),
        "user_verified": rng.random() < 0.1,
        "date": at(rng.choice(DAYS)) + timedelta(seconds=rng.choice(SECONDS)),
        "text": " ".join(rng.sample(tokens, len(tokens))),
        "hashtags": rng.choice(
            [str(tags)] * 6
            + ["[]", str(tags)[:-3], str(tags).replace("'", '"'), "['a'bc']"]
        ),
        "source": rng.choice(["Web", "web", 'Feed"n", Inc.']),
        "retweets": rng.choice([-1, 0, 0, 7]),
        "favorites": rng.choice([-2, 0, 1, 4, 900]),
        "is_retweet": rng.random() < 0.1,
    }
    return {name: value for name, value in post.items() if rng.random() > 0.06}


def _random_retweet(rng: random.Random, original: dict) -> dict:
    delay = timedelta(seconds=rng.choice([-0.5, 0, 90.5, 86400, 86400.5]))
    return {
        **_random_post(rng),
        "text": f"RT @{original.get('user_name')}: {original.get('text')}",
        "date": original.get("date", at("03-01")) + delay,
        "is_retweet": True,
    }


def _random_feed(rng: random.Random) -> list[dict]:
    posts = [_random_post(rng) for _ in range(200)]
    posts += [_random_retweet(rng, rng.choice(posts)) for _ in range(60)]
    posts += [
        {**_random_post(rng), "id": "refetched", "text": f"#fresh{i % 3}"}
        for i in range(30)
    ]
    posts += [{**_random_post(rng), "id": "copied", "date": None}]
    delays = [-0.5, 0, 30, 3600, 3600.5, 86400, 86400.5, 900000]
    feed = [
        {
            **post,
            "delivery_id": delivery_id,
            "fetched_at": (post.get("date") or at("03-29"))
            + timedelta(seconds=rng.choice(delays)),
        }
        for delivery_id, post in zip(rng.sample(range(-500, 500), len(posts)), posts)
    ]
    feed += rng.choices(feed, k=40)
    return rng.sample(feed, len(feed))


def _random_exports(rng: random.Random) -> list[dict]:
    def format_record(fields: list[str]) -> str:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        return csv_record(fields, rng.choice(["\n", "\r\n"]), quoting)

    def make_valid_records(count: int) -> str:
        lengths = rng.choices([16] * 20 + list(range(1, 16)), k=count)
        return "".join(
            format_record(csv_fields(_random_post(rng))[:length]) for length in lengths
        )

    invalid_posts = [
        {**_random_post(rng), name: value}
        for name, values in BAD_VALUES.items()
        for value in values
    ]
    duplicate_content = HEADER + make_valid_records(10)
    contents = [
        None,
        "",
        HEADER,
        HEADER.strip(),
        duplicate_content,
        duplicate_content,
        "\ufeff" + HEADER.replace("\n", "\r\n") + make_valid_records(80),
        format_record(['po"st,\nkey', "", *POST_COLUMNS[2:13]])
        + make_valid_records(10).rstrip("\r\n"),
        format_record(["user_name", "id", *POST_COLUMNS[2:], "lang"])
        + format_record(csv_fields({}) + [""]),
        HEADER
        + make_valid_records(3)
        + "".join(
            format_record(csv_fields(post)) + make_valid_records(1)
            for post in invalid_posts
        ),
        HEADER
        + format_record(csv_fields(invalid_posts[0])[:7])
        + format_record(csv_fields(invalid_posts[0]) + [",\n", ""]),
    ]
    return [
        {
            "file_id": i - 1,
            "file_name": f"../{i // 2}",
            "received_at": at("03-01"),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
