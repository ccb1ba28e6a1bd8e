"""Tests for the search index and CSV export sinks."""

import json

import pytest
from pyspark.sql.types import StructType

from tagtide.sinks.counts_csv import read_counts_csv, write_counts_csv
from tagtide.sinks.delivery import deliver
from tagtide.sinks.search_index import Receipt, SearchIndex


def counts(spark, num_tags, each=1):
    return spark.range(num_tags).selectExpr(
        "concat('t', id) AS hashtag", f"bigint({each}) AS count"
    )


def test_index_replace_overwrites_existing_documents(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    assert index.replace(counts(spark, 50)) == Receipt(50, 50)
    assert index.replace(counts(spark, 1, each=7)) == Receipt(1, 1)
    assert [row.document for row in index.read().collect()] == [
        '{"hashtag":"t0","count":7}'
    ]
    (line,) = "".join(
        path.read_text() for path in tmp_path.glob("documents/part*")
    ).splitlines()
    assert json.loads(line) == {
        "doc_id": "t0",
        "document": {"hashtag": "t0", "count": 7},
    }
    fields = json.loads((tmp_path / "mapping.json").read_text())["mappings"][
        "properties"
    ]
    assert fields == {"hashtag": {"type": "keyword"}, "count": {"type": "integer"}}
    assert json.loads((tmp_path / "receipt.json").read_text()) == {
        "attempted": 1,
        "accepted": 1,
    }


def test_count_overflow_raises_and_preserves_existing_documents(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.replace(counts(spark, 3))
    with pytest.raises(Exception, match="32-bit"):
        index.replace(counts(spark, 1, each=2**31))
    assert index.read().count() == 3


def test_index_supports_bigint_count_schema(spark, tmp_path):
    index = SearchIndex(
        spark, str(tmp_path), StructType.fromDDL("hashtag string, count bigint")
    )
    index.replace(counts(spark, 1, each=2**31))
    assert index.read().first()["count"] == 2**31
    assert '"long"' in (tmp_path / "mapping.json").read_text()


def test_delivery_recreates_index_before_sending_documents_by_id(spark, tmp_path):
    call_log = tmp_path / "calls"

    class Client:
        def drop(self):
            call_log.write_text("drop")

        def create(self, mapping):
            fields = mapping["mappings"]["properties"]
            call_log.write_text(f"{call_log.read_text()} {fields['hashtag']['type']}")

        def send(self, batch):
            assert call_log.read_text() == "drop keyword" and len(batch) <= 4
            assert all(
                json.loads(document)["hashtag"] == doc_id for doc_id, document in batch
            )
            return [400 if doc_id == "t3" else 201 for doc_id, _ in batch]

    index = SearchIndex(spark, str(tmp_path / "index"))
    index.replace(counts(spark, 50))
    status_codes = dict(deliver(index, Client(), batch_size=4).collect())
    assert status_codes == {f"t{number}": 201 for number in range(50)} | {"t3": 400}


def test_csv_export_overwrites_previous_rows_and_writes_header_per_file(
    spark, tmp_path
):
    write_counts_csv(counts(spark, 30), str(tmp_path))
    write_counts_csv(counts(spark, 9).repartition(3), str(tmp_path))
    headers = [path.read_text().splitlines()[0] for path in tmp_path.glob("*/*.csv")]
    assert headers == ["hashtag,count"] * 3
    assert read_counts_csv(spark, str(tmp_path)).count() == 9
