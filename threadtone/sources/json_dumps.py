"""Strict parsing, quarantine and profiling for JSON Lines dumps of comments and submissions."""

import posixpath
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    inline_outer,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from threadtone.runtime import unique_name
from threadtone.sources.files import Files
from threadtone.sources.line_files import is_blank, read_lines

GOOD, BAD, BLANK = "good", "bad", "blank"

# Generated randomly per process to avoid collisions with input data.
_ENVELOPE = unique_name("line")
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_INTEGER = r"^-?[0-9]+\z"
# A numeric literal that may not round-trip through the parser: a decimal, an exponent form, or -0.
_LOSSY_NUMBER = r"-?[0-9]++[.eE][0-9eE+-]++|-0"
# Captures the next lossy number outside a string, and the text since the previous match.
_NEXT_LOSSY_NUMBER = rf'\G(?<before>(?:{_JSON_STRING}|[^"0-9-]++|(?!{_LOSSY_NUMBER})[0-9-]++)*+)(?<number>{_LOSSY_NUMBER})'
# Matches the start of a parsed value that may be a lossy number, or an array or object with one.
_MAY_CONTAIN_LOSSY_NUMBER = r'^(?:-?[0-9]++\.|0\z|"-?Infinity"\z|[\[{][^0-9I]*+[0-9I])'


def _parse_json_record(
    lines: DataFrame, line: Column, record_type: DataType
) -> DataFrame:
    """Parse each line into ``record``, which is null unless it is exactly one valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the line in
    an envelope makes that content detectable. The generator blocks predicate pushdown past the
    parser, which would reparse the line for each downstream filter.
    """
    schema = (
        StructType().add(_ENVELOPE, ArrayType(record_type)).add("damage", StringType())
    )
    wrapped = concat(
        lit(f'{{"{_ENVELOPE}":['), line, lit(f',{{"id":"{_ENVELOPE}"}}]}}')
    )
    parsed = inline_outer(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    items = col("_items")
    is_valid = (
        isnull("_damage") & (size(items) == 2) & (get(items, 1)["id"] == _ENVELOPE)
    )
    return (
        lines.select("*", parsed.alias("_items", "_damage"))
        .withColumn("record", when(is_valid, get(items, 0)))
        .drop("_items", "_damage")
    )


def _restore_number_literals(records: DataFrame, names: list[str]) -> DataFrame:
    """Restore the original numeric literals in the string fields ``names`` of ``record``.

    The parser converts decimals to doubles, which turns ``1.50`` into ``1.5``. The few lines that
    may be affected are reparsed with those numbers wrapped in marker-delimited strings.
    """
    record = col("record")
    may_be_lossy = reduce(
        or_, [record[name].rlike(_MAY_CONTAIN_LOSSY_NUMBER) for name in names]
    )
    replacement = f'${{before}}"{_ENVELOPE}${{number}}{_ENVELOPE}"'
    wrapped = regexp_replace("raw_line", _NEXT_LOSSY_NUMBER, replacement)
    parsed = when(
        may_be_lossy, from_json(wrapped, _string_schema(names), _STRICT_JSON_OPTIONS)
    )
    restored = record
    for name in names:
        unwrapped = regexp_replace(col("_again")[name], f'"?{_ENVELOPE}"?', "")
        restored = restored.withField(name, unwrapped)
    return (
        records.select("*", explode_outer(array(parsed)).alias("_again"))
        .withColumn("record", when(isnull("_again"), record).otherwise(restored))
        .drop("_again")
    )


def _string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema``, an ``outcome`` and, for bad lines, a ``reason``.

    A line is good if it is one JSON object with ``id`` and ``retrieved_on``, and its numeric
    fields are 64-bit integers, quoted or unquoted. Otherwise it is blank, or bad with the first
    applicable reason: ``malformed``, ``missing_key`` or ``bad_number``.

    Non-string values in string fields are serialized as JSON. The parser cannot serialize values
    nested more than 1,000 levels deep, so those lines are classified as malformed.
    """
    record = col("record")
    long_cols = {
        name: when(record[name].rlike(_INTEGER), record[name]).try_cast("long")
        for name in schema.names
        if schema[name].dataType == LongType()
    }
    cast_failures = [
        record[name].isNotNull() & value.isNull() for name, value in long_cols.items()
    ]
    is_blank_line = is_blank(col("raw_line"))
    reason = (
        when(is_blank_line, None)
        .when(record.isNull(), "malformed")
        .when(record["id"].isNull() | record["retrieved_on"].isNull(), "missing_key")
        .when(reduce(or_, cast_failures), "bad_number")
    )
    typed_cols = [
        long_cols.get(name, record[name]).alias(name) for name in schema.names
    ]
    outcome = (
        when(col("reason").isNotNull(), BAD).when(is_blank_line, BLANK).otherwise(GOOD)
    )
    records = _parse_json_record(lines, col("raw_line"), _string_schema(schema.names))
    return (
        _restore_number_literals(
            records, [name for name in schema.names if name not in long_cols]
        )
        .select(*lines.columns, *typed_cols, reason.alias("reason"))
        .withColumn("outcome", outcome)
    )


def parse_valid_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines and return the valid records as typed rows with their ``line_id``."""
    parsed_df = parse_lines(lines, schema)
    return parsed_df.where(col("outcome") == GOOD).select(*schema.names, "line_id")


@dataclass(frozen=True)
class LoadedDump:
    """Output tables of a dump load: valid rows and quarantined lines."""

    rows: DataFrame
    quarantine: DataFrame


def load_dump(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table_path: str,
    quarantine_path: str,
) -> LoadedDump:
    """Load the dump files at ``path`` into two new Parquet tables, parsing them only once.

    Valid rows go to ``table_path``, and bad lines go to ``quarantine_path`` with their file name
    and reason. A single write stages both in a hidden directory. ``table_path`` is published last,
    so it exists only once the load is complete.
    """
    files, outcome = Files(spark), col("outcome")
    targets = {BAD: quarantine_path, GOOD: table_path}
    for target in targets.values():
        files.refuse_existing(target)
    error_cols = ["file_name", "reason", "raw_line"]
    parsed_df = (
        parse_lines(read_lines(spark, path), schema)
        .where(~is_blank(col("raw_line")))
        .withColumns({name: when(outcome == BAD, col(name)) for name in error_cols})
        .select(*schema.names, *error_cols, outcome)
    )
    with files.draft_folder(
        posixpath.dirname(table_path.rstrip("/")) or "."
    ) as staging_dir:
        parsed_df.write.partitionBy("outcome").parquet(staging_dir)
        for partition_value, target in targets.items():
            files.publish_folder(f"{staging_dir}/outcome={partition_value}", target)
    return LoadedDump(
        rows=spark.read.schema(schema).parquet(table_path),
        quarantine=spark.read.schema(parsed_df.select(error_cols).schema).parquet(
            quarantine_path
        ),
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Filter to JSON objects and add ``fields``, listing each top-level field's name and JSON type.

    Every string is prefixed with ``s`` before parsing, so a value's first character identifies its
    type even when read as text. This distinguishes ``"1"`` from ``1`` without a schema.
    """
    tagged_line = regexp_replace("raw_line", _JSON_STRING, '"s$1"')
    record = col("record")

    def describe_field(name: Column) -> Column:
        value = record[name]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(_INTEGER), "integer")
            .otherwise("decimal")
        )
        return struct(
            substr(name, lit(2)).alias("field_name"), json_type.alias("json_type")
        )

    return (
        _parse_json_record(lines, tagged_line, MapType(StringType(), StringType()))
        .where(record.isNotNull())
        .withColumn(
            "fields", transform(array_distinct(map_keys(record)), describe_field)
        )
        .drop("record")
    )
