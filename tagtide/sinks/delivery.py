"""Load documents into a live search index through a caller-supplied client."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagtide.runtime import files
from tagtide.runtime.task_files import TaskFileSystem
from tagtide.sinks.search_index import SearchIndex, index_mapping, read_documents

# HTTP status codes indicating that a document was indexed.
SUCCESS_STATUS_CODES = (200, 201)

_REPLY_SCHEMA = "doc_id string, reply int"


class IndexClient(Protocol):
    """A search index client. It is pickled for executors and raises if the index is unreachable."""

    def drop(self) -> None:
        """Drop the index if it exists."""

    def create(self, mapping: dict) -> None:
        """Create an empty index with the given field mapping."""

    def send(self, documents: list[tuple[str, str]]) -> list[int]:
        """Upsert ``(id, JSON)`` pairs by ID and return the HTTP status code for each."""


def deliver(
    index: SearchIndex, client: IndexClient, batch_size: int = 500
) -> DataFrame:
    """Rebuild a live index from an exported index, sending the documents from executors.

    Returns the HTTP status code (``reply``) for each ``doc_id``, which is also saved with the
    export. Task retries are idempotent because documents are resent with the same IDs.
    """

    def send_partition(batches):
        for batch in batches:
            documents = list(
                zip(batch["doc_id"].to_pylist(), batch["document"].to_pylist())
            )
            offsets = range(0, len(documents), batch_size)
            codes = [
                code
                for i in offsets
                for code in client.send(documents[i : i + batch_size])
            ]
            yield batch.select(["doc_id"]).append_column(
                "reply", pa.array(codes, pa.int32())
            )

    responses = (
        index.read()
        .select("doc_id", "document")
        .mapInArrow(send_partition, _REPLY_SCHEMA)
    )
    # Clear previous responses first so that a failed delivery leaves no stale results.
    responses.limit(0).write.json(f"{index.folder}/replies", mode="overwrite")
    client.drop()
    client.create(index_mapping(index.schema))
    responses.write.json(f"{index.folder}/replies", mode="append")
    return read_replies(index)


def read_replies(index: SearchIndex) -> DataFrame:
    """Read the status code (``reply``) for each ``doc_id`` in the latest delivery of ``index``."""
    return index.spark.read.schema(_REPLY_SCHEMA).json(f"{index.folder}/replies")


@dataclass(frozen=True)
class FolderIndex:
    """A file-backed fake index for testing delivery without a server.

    ``folder`` is a fully qualified path. ``reply`` maps a document ID to an HTTP status code;
    None simulates an unreachable index.
    """

    folder: str
    reply: Callable[[str], int] | None

    def drop(self) -> None:
        self._reach().write(f"{self.folder}/current", b"")

    def create(self, mapping: dict) -> None:
        fs = self._reach()
        generation_path = f"{self.folder}/{uuid.uuid4().hex}"
        fs.write(f"{generation_path}/_mapping.json", json.dumps(mapping).encode())
        fs.write(f"{self.folder}/current", generation_path.encode())

    def send(self, documents: list[tuple[str, str]]) -> list[int]:
        fs = self._reach()
        with fs.open(f"{self.folder}/current") as pointer_file:
            generation_path = pointer_file.read().decode()
        status_codes = [
            self.reply(doc_id) if generation_path else 404 for doc_id, _ in documents
        ]
        for (doc_id, document), status_code in zip(documents, status_codes):
            if status_code in SUCCESS_STATUS_CODES:
                line = json.dumps({"doc_id": doc_id, "document": json.loads(document)})
                fs.write(
                    f"{generation_path}/{uuid.uuid5(uuid.NAMESPACE_URL, doc_id)}",
                    line.encode(),
                )
        return status_codes

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently indexed documents. The index must already exist."""
        return read_documents(spark, files.read_text(spark, f"{self.folder}/current"))

    def _reach(self) -> TaskFileSystem:
        if self.reply is None:
            raise ConnectionError(f"The index at {self.folder} does not answer")
        return TaskFileSystem()
