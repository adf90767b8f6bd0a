"""Reader for headerless CSV files of manually assigned labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, from_csv, inline, lit

from threadtone.functions.labels import stance
from threadtone.sources.line_files import is_blank, read_lines
from threadtone.sources.schemas import LABELS

_CSV_OPTIONS = {"escape": '"', "maxColumns": "1000000"}


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the first four fields of each non-blank line by position and add the main ``label``.

    Missing and empty fields are null, extra fields are ignored, and header rows are read as data.
    """
    lines = read_lines(spark, path).where(~is_blank(col("raw_line")))
    # Prepend a dummy field because the parser treats the start of a task's first line specially.
    padded_line = concat(lit(","), "raw_line")
    fields = from_csv(padded_line, f"shield string, {LABELS.toDDL()}", _CSV_OPTIONS)
    label = stance(col("label_main")).alias("label")
    return lines.select(inline(array(fields))).select(*LABELS.names, label)
