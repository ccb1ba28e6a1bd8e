"""CSV export of hashtag counts for manual upload to a dashboard."""

from pyspark.sql import DataFrame, SparkSession


def write_counts_csv(counts: DataFrame, export_folder: str) -> None:
    """Replace the export. Every file starts with ``hashtag,count``, so each can go up alone."""
    export_df = counts.select("hashtag", "count")
    export_df.write.csv(f"{export_folder}/counts_csv", mode="overwrite", header=True)


def read_counts_csv(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read the export, failing if a file's header does not match the schema."""
    return spark.read.schema("hashtag string, count bigint").csv(
        f"{export_folder}/counts_csv", header=True, enforceSchema=False, mode="FAILFAST"
    )
