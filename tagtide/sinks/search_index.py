"""Export the dashboard's search index as a field mapping and one JSON document per hashtag."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.functions.numbers import checked_int
from tagtide.runtime import files
from tagtide.runtime.scratch import staged
from tagtide.schemas import SEARCH_DOCUMENT

logger = logging.getLogger(__name__)

# Spark type to index field type. Strings map to keyword so that charts bucket by the exact tag.
FIELD_TYPES = {"string": "keyword", "int": "integer", "bigint": "long"}


@dataclass(frozen=True)
class Receipt:
    """Counts of the documents written and of those successfully read back."""

    attempted: int
    accepted: int


def index_mapping(schema: StructType = SEARCH_DOCUMENT) -> dict:
    """Build the index field mapping for documents with the given ``schema``."""
    fields = {
        field.name: {"type": FIELD_TYPES[field.dataType.simpleString()]}
        for field in schema
    }
    return {"mappings": {"properties": fields}}


def build_search_documents(
    counts: DataFrame, schema: StructType = SEARCH_DOCUMENT
) -> DataFrame:
    """Serialize hashtag counts to ``doc_id`` and ``document`` columns.

    The hashtag is the document ID, so resending is idempotent. A count that overflows a 32-bit
    field fails the job.
    """
    count = F.col("count")
    if schema["count"].dataType.simpleString() == "int":
        count = checked_int(count, "count")
    return counts.select(
        F.col("hashtag").alias("doc_id"),
        F.to_json(F.struct("hashtag", count.alias("count"))).alias("document"),
    )


def read_documents(
    spark: SparkSession, folder: str, schema: StructType = SEARCH_DOCUMENT
) -> DataFrame:
    """Read exported documents, returning ``doc_id``, the parsed fields and the raw JSON."""
    raw_df = spark.read.schema("doc_id string, document string").json(folder)
    parsed_df = raw_df.withColumn("fields", F.from_json("document", schema))
    return parsed_df.select("doc_id", "fields.*", "document")


@dataclass(frozen=True)
class SearchIndex:
    """An index exported as ``mapping.json``, ``documents/`` and ``receipt.json`` in a folder.

    Each line under ``documents/`` holds a ``doc_id`` and the ``document`` to store under it.
    """

    spark: SparkSession
    folder: str
    schema: StructType = SEARCH_DOCUMENT

    def replace(self, counts: DataFrame) -> Receipt:
        """Overwrite the index with ``counts``, keeping the old documents if serialization fails."""
        observation = Observation()
        line = F.format_string(
            '{"doc_id":%s,"document":%s}', _as_json("doc_id"), "document"
        )
        with staged(
            build_search_documents(counts, self.schema).select(line.alias("line"))
        ) as documents:
            observed_df = documents.observe(
                observation, F.count("*").alias("documents")
            )
            observed_df.write.mode("overwrite").text(f"{self.folder}/documents")
        self._write_json("mapping.json", index_mapping(self.schema))
        receipt = Receipt(
            observation.get["documents"], accepted=self.read().dropna().count()
        )
        self._write_json("receipt.json", asdict(receipt))
        logger.info("Published to %s: %s", self.folder, receipt)
        return receipt

    def read(self) -> DataFrame:
        """Read the documents, returning ``doc_id``, the parsed fields and the raw JSON."""
        return read_documents(self.spark, f"{self.folder}/documents", self.schema)

    def _write_json(self, file_name: str, content: dict) -> None:
        files.write_text(self.spark, f"{self.folder}/{file_name}", json.dumps(content))


def _as_json(column_name: str) -> Column:
    return F.to_json(F.col(column_name).cast("variant"))
