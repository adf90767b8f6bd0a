"""Read and write reports, each stored in its own directory as one CSV file with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtone.runtime import unique_name
from threadtone.sources.files import Files

# Maps each report's directory name to the name and type of its key column.
REPORT_KEYS = {
    "title": ("title", "string"),
    "day": ("date", "string"),
    "state": ("state", "string"),
    "comment_score": ("comment_score", "bigint"),
    "submission_score": ("submission_score", "bigint"),
    "top_positive": ("title", "string"),
    "top_negative": ("title", "string"),
}

# Use RFC 4180 quoting and disable trimming so titles round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    rows: DataFrame, output: str, report: str, overwrite: bool = False
) -> None:
    """Write the report's key, ``Positive`` and ``Negative`` to ``output/report/report.csv``.

    Rows are computed in parallel and shuffled to a single partition only for the write. They are
    sorted by ``place`` if that column exists. The file is staged and then renamed, so overwriting
    replaces only the report file.
    """
    files = Files(rows.sparkSession)
    folder = f"{output}/{report}"
    file_name = f"{report}.csv"
    files.refuse_existing(folder, overwrite)
    if set(files.names(folder)) - {file_name}:
        raise FileExistsError(
            f"{folder} holds files that are not this report; move them first."
        )
    output_df = rows.repartition(1)
    if "place" in rows.columns:
        output_df = output_df.sortWithinPartitions("place")
    key, _ = REPORT_KEYS[report]
    share_cols = [col("positive").alias("Positive"), col("negative").alias("Negative")]
    with files.draft_folder(folder) as staging_dir:
        output_df.select(key, *share_cols).write.options(**_CSV_OPTIONS).csv(
            staging_dir
        )
        (part_file,) = files.names(staging_dir)
        files.publish_file(f"{staging_dir}/{part_file}", f"{folder}/{file_name}")


def read_report(spark: SparkSession, output: str, report: str) -> DataFrame:
    """Read a report's key, ``positive`` and ``negative`` from all files in its directory."""
    key, key_type = REPORT_KEYS[report]
    # Use a unique null marker to distinguish a quoted empty key from a missing one.
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": unique_name("null")}
    schema = f"{key} {key_type}, positive double, negative double"
    return spark.read.schema(schema).options(**options).csv(f"{output}/{report}")
