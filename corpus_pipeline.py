"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns the input for the next stage. Every stage except the last preserves its input columns,
regardless of their names. Texts are never truncated, a null id is treated as a regular id, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.columns import filter_documents
from tagtide.llm.decontamination import drop_contaminated
from tagtide.llm.jobs import SHARDS, read_table, build_training_mixture
from tagtide.llm.language import fit_dictionaries, identify_languages
from tagtide.llm.near_duplicates import drop_near_duplicates
from tagtide.llm.sharding import assign_shards
from tagtide.runtime.scratch import materialize, release


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified with a clear margin.

    Language models are fitted on rows with a ``lang`` label and applied to all rows. Ties, null
    texts and texts without letters are dropped. Duplicate rows are kept or dropped together. If
    no row has a ``lang``, no language can be identified and all rows are dropped.
    """
    models = fit_dictionaries(docs)
    return filter_documents(
        docs, lambda df: identify_languages(df, models).filter("not rejected")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, using five-word shingles and an 80% similarity threshold.

    Each cluster keeps a single copy of the document with the lowest id. A null or blank text
    forms its own cluster.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times.

    A null source is treated as a separate source. Texts without words are dropped, and duplicate
    rows are sampled individually.
    """
    return build_training_mixture(docs).documents().select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into equal-sized shards, adding ``row_number``, ``shard`` and ``slot``.

    Every row gets its own slot, including duplicates and rows with null text. Existing columns
    with those three names are overwritten.
    """
    return assign_shards(docs, ["doc_id", F.xxhash64("text")], SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
