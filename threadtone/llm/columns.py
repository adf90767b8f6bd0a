"""Built-in expressions over the columns of a corpus."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

# What separates words. Python's ``bytes.split`` and Arrow's ASCII kernels use the same set.
WHITESPACE = " \t\n\v\f\r"


def document_id_as_long() -> Column:
    """``doc_id`` as a long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """``text``, with the empty text for null."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """The UTF-8 bytes of ``text``; none for null."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """What decisions about a document are joined on: its id, and a hash of its text.

    Keys sort by id, null first, and are never null themselves. Repeated rows share a key, while
    different texts under one id stay apart.
    """
    return struct(
        document_id_as_long(), xxhash64(text_or_empty()).alias("text_hash")
    ).alias("document")


def with_document_key(documents: DataFrame) -> DataFrame:
    """``document``, the key, and ``row``: all input columns in a struct, where none can clash."""
    return documents.select(document_key(), struct("*").alias("row"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def in_fold(n_folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``doc_id``, written as text, puts a row in ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
