"""Tests for parsing and loading CSV exports. All malformed records here are synthetic."""

import csv
import gzip
import random
from itertools import product

import pytest

from tagtide.plans import loading
from tagtide.sinks.tables import TWEETS
from tagtide.sources.csv_records import read_records
from tagtide.sources.landing import Landing, land_exports
from tests.builders import HEADER, at, csv_fields, csv_record, export, make_df
from tests.compare import assert_same_rows


def make_landing(spark, folder, *contents):
    rows = [
        {
            "file_id": i,
            "file_name": f"f{i}.csv",
            "received_at": at("03-01"),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
    land_exports(make_df(spark, "export_files", rows), str(folder))
    return Landing.open(spark, str(folder))


def read(spark, folder, block_bytes=10**9):
    return read_records(Landing.open(spark, str(folder)).readable, block_bytes)


@pytest.mark.parametrize(
    "header", [HEADER, HEADER.replace("\n", "\r\n")], ids=["lf", "crlf"]
)
@pytest.mark.parametrize("block_bytes", [10**9, 20_000], ids=["whole", "split"])
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path, block_bytes, header):
    rng = random.Random(1)

    def random_field():
        return "".join(
            rng.choices('a,""\n\\ #\té😷\0', k=rng.choice([0, 1, 2, 3, 6, 300]))
        )

    records = [[random_field() for _ in range(rng.randint(1, 4))] for _ in range(2000)]
    dialects = list(product(["\n", "\r\n"], [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    content = header + "".join(
        csv_record(fields, *rng.choice(dialects)) for fields in records
    )
    (tmp_path / "a.csv").write_bytes(content.encode())
    rows = read(spark, tmp_path, block_bytes).orderBy("record_no").collect()
    parsed = [
        [row.id, row.user_name, row.user_location, row.user_description] for row in rows
    ]
    assert [row.fields for row in rows] == [len(fields) for fields in records]
    assert parsed == [
        [value or None for value in (fields + [""] * 3)[:4]] for fields in records
    ]


def test_splitting_files_preserves_records(spark, workspace, odd_dir):
    folder = workspace.landing_folder(odd_dir)
    unsplit_df, split_df = (
        read(spark, folder, size).select("*", "fault.*") for size in (10**9, 700)
    )
    assert_same_rows(split_df.drop("fault"), unsplit_df.drop("fault"))


def test_record_can_span_multiple_blocks(spark, tmp_path):
    body = "line\n" * 300 + "y" * 900 + "\nend"
    (tmp_path / "a.csv").write_text(export({"id": "1", "text": body}, {"id": "2"}))
    assert dict(read(spark, tmp_path, 300).select("id", "text").collect()) == {
        "1": body,
        "2": None,
    }


@pytest.mark.parametrize("block_bytes", [10**9, 64, 7])
def test_malformed_records_parse_consistently_across_block_sizes(
    spark, tmp_path, block_bytes
):
    records = [
        '1,5" tall',
        "",
        '2,"a"b"\r',
        "3" + "," * 21_000,
        '4,"x\n\ny"',
        '5,"open',
        "6",
    ]
    content = f"\n{HEADER}" + "\n".join(records)
    (tmp_path / "a.csv").write_text(content, newline="")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content.encode()))
    parsed_df = read(spark, tmp_path, block_bytes).orderBy("file", "record_no")
    assert (
        parsed_df.select(
            "record_no", "id", "user_name", "fields", "fault.reason"
        ).collect()
        == [
            (1, "1", '5" tall', 2, None),
            (2, "2", 'a"b', 2, None),
            (3, "3", None, 21_001, "extra_fields"),
            (4, "4", "x\n\ny", 2, None),
            (5, "5", '"open\n6', 2, "unclosed_quote"),
        ]
        * 2
    )


def test_files_are_loaded_or_reported_regardless_of_name_or_depth(
    spark, workspace, tmp_path
):
    contents = {
        "day=1/posts.csv": export({"id": "1"}),
        "day=2/posts.csv": export({"id": "2", "retweets": "12k"}),
        "plain/deep/_posts.csv": export({"id": "3"}),
        "plain/.uploading": export({"id": "4"}),
        "_SUCCESS": "",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    tweets = workspace.database.table(TWEETS)
    loading.load_sound_files(
        Landing.open(spark, str(tmp_path)), tweets, workspace.export_folder
    )
    assert sorted(row.id for row in tweets.read().collect()) == ["1", "3"]
    rejected_df = loading.read_rejected_files(spark, workspace.export_folder)
    reasons = dict(rejected_df.select("file_name", "reason").collect())
    assert reasons == {"day=2/posts.csv": "bad_records", "plain/.uploading": "hidden"}

    patterns = [
        "day=[12]/*.csv",
        "day=1/posts.csv",
        "pl?in/d*",
        "*/*.tsv",
        "plain/.uploading",
    ]
    landing = Landing.open(spark, [f"{tmp_path}/{pattern}" for pattern in patterns])
    paths = sorted(
        row.file.removeprefix(f"file:{tmp_path}/") for row in landing.readable.collect()
    )
    assert paths == sorted(contents)[1:]
    assert landing.unmet.collect() == [(f"file:{tmp_path}/*/*.tsv", "missing")]


def test_land_exports_preserves_bytes(spark, tmp_path):
    make_landing(spark, tmp_path / "in box", "\ufeffé\r\nno ending", "", None)
    landed = {
        path.name: path.read_bytes() for path in (tmp_path / "in box").glob("*.csv")
    }
    assert landed == {
        "export-0.csv": "\ufeffé\r\nno ending".encode(),
        "export-1.csv": b"",
    }


def test_inventory_uses_directory_listing_without_manifest(spark, tmp_path):
    (tmp_path / "a+b 100%é.csv").write_text(export({"id": "1"}, {"id": "2"}))
    (tmp_path / "nothing.csv").touch()
    inventory_df = Landing.open(spark, str(tmp_path)).inventory
    audit_rows = loading.audit_files(inventory_df, read_records(inventory_df)).collect()
    actual = {(row.file_name, row.status, row.records) for row in audit_rows}
    assert actual == {("a+b 100%é.csv", "ok", 2), ("nothing.csv", "empty", 0)}


def test_missing_and_empty_files_raise_different_errors(spark, tmp_path):
    loading.require_all_files(make_landing(spark, tmp_path / "header", HEADER))
    with pytest.raises(FileNotFoundError, match="f1.csv"):
        loading.require_all_files(
            make_landing(spark, tmp_path / "missing", HEADER, None)
        )
    with pytest.raises(ValueError, match="zero bytes"):
        loading.require_all_files(make_landing(spark, tmp_path / "empty", ""))
    with pytest.raises(FileNotFoundError):
        loading.require_all_inputs(
            Landing.open(spark, f"{tmp_path}/absent"), f"{tmp_path}/out"
        )


def test_bad_record_policies_fail_load_reject_file_or_quarantine(
    spark, workspace, tmp_path
):
    long_record = csv_fields({"id": "long"}) + ["a,\nb"]
    bad_csv = export({"id": "beside"}, {"id": "bad", "retweets": "12k"}) + csv_record(
        long_record, "\r\n"
    )
    landing = make_landing(spark, tmp_path, export({"id": "sound"}), bad_csv, None, "")
    tweets = workspace.stored(TWEETS, make_df(spark, "tweets", [{"id": "old"}]))
    report_dir = workspace.export_folder

    def get_stored_ids():
        return sorted(row.id for row in tweets.read().collect())

    with pytest.raises(loading.BadRecordError, match="f1.csv"):
        loading.load_all_or_nothing(landing, tweets, report_dir)
    assert get_stored_ids() == ["old"]

    loading.load_sound_files(landing, tweets, report_dir)
    assert get_stored_ids() == ["sound"]
    rejected_df = loading.read_rejected_files(spark, report_dir).select(
        "file_id", "reason"
    )
    assert dict(rejected_df.collect()) == {1: "bad_records", 2: "missing", 3: "empty"}

    quarantine = (
        loading.load_valid_records(landing, tweets, report_dir)
        .orderBy("record_no")
        .collect()
    )
    assert get_stored_ids() == ["beside", "sound"]
    assert [(row.record_no, row.raw_value) for row in quarantine] == [
        (2, "12k"),
        (3, None),
    ]
    assert (
        quarantine[0].field_values[13] == "12k"
        and quarantine[1].field_values == long_record
    )
