"""Removing boilerplate lines that many documents share, with built-in expressions only.

Lines travel as 128-bit hashes. They are range-partitioned by hash, sorted further by document and
position, and streamed past a rank that tells the first document of each hash from the later ones.
The outcome is a compressed keep bitmap per document, which is applied to the texts separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    flatten,
    floor,
    get,
    lit,
    pmod,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from threadtone.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    with_document_key,
)
from threadtone.llm.partitioning import shuffle_partitions
from threadtone.runtime import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_WORD_BITS = 64
_KEEP_ALL_MASK = -1


def _split_lines(text: Column) -> Column:
    return F.split(coalesce(text.cast("string"), lit("")), "\n")


def _bitmap_word_index(position: Column) -> Column:
    return floor(position / _WORD_BITS).cast("int")


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """``hash``, ``document`` and ``position`` of each line whose key is long enough."""
    split = documents.select(document_key(), _split_lines(col("text")).alias("lines"))
    lines = split.select(
        "document", posexplode_outer("lines").alias("position", "line")
    )
    stripped = btrim("line", lit(WHITESPACE))
    digest = unhex(substring(sha2(ascii_lower(stripped), 256), 1, 32))
    long_enough = lines.where(F.length(stripped) >= min_chars)
    return long_enough.select(digest.alias("hash"), "document", "position")


def _with_document_rank(lines: DataFrame, *group: str) -> DataFrame:
    """``lines`` with the ``rank`` of their document in the group, 1 for the greatest id."""
    ordered = lines.repartitionByRange(*group)
    ordered = ordered.sortWithinPartitions(*group, desc("document"), "position")
    stream = Window.partitionBy(*group).orderBy(desc("document"))
    return ordered.withColumn("rank", dense_rank().over(stream))


def _find_lines_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """``document`` and ``position`` of the lines to drop.

    A hash is first ranked within slices of the documents, so a line that is everywhere spreads over
    all tasks. Past ``min_documents`` in a slice it is dropped for certain. Only the leaders of the
    slices meet, to settle how many documents hold the line and which comes first.
    """
    sliced = lines.withColumn(
        "slice", pmod(xxhash64("document"), shuffle_partitions(lines))
    )
    in_slices = _with_document_rank(sliced, "hash", "slice")
    is_leader = col("rank") <= min_documents
    leaders = _with_document_rank(
        in_slices.where(is_leader).drop("slice", "rank"), "hash"
    )
    outranked = leaders.withColumn(
        "n_holders", F.max("rank").over(Window.partitionBy("hash"))
    )
    outranked = outranked.where((col("rank") > 1) & (col("n_holders") >= min_documents))
    certain = in_slices.where(~is_leader)
    return certain.select("document", "position").union(
        outranked.select("document", "position")
    )


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``document`` and ``keep_bitmap`` for each document that loses a line; others keep all.

    Texts are split at line feeds. A line's key is the line without ASCII white space at its ends
    and with A-Z lower-cased. A key of ``min_chars`` or more code points that ``min_documents`` or
    more documents hold stays only in the one with the greatest ``doc_id``, as often as it occurs.

    Bit ``i % 64`` of word ``i // 64`` is set if line ``i`` stays. The words are run-length coded:
    each entry is ``n_full`` words that keep everything, then one ``literal`` word. Lines after the
    last entry stay.

    Null and empty texts are one empty line. Repeated rows are one document. Different texts under
    one id are different documents, ordered by a hash of the text. A null id is the smallest.
    """
    # Range partitioning samples its input first; the checkpoint saves hashing the texts twice.
    dropped = _find_lines_to_drop(
        materialize(_hash_lines(documents, min_chars)), min_documents
    )
    bit = call_function("shiftleft", lit(1).cast("long"), col("position") % _WORD_BITS)
    words = dropped.groupBy(
        "document", _bitmap_word_index(col("position")).alias("number")
    ).agg(bitwise_not(bit_or(bit)).alias("literal"))
    listed = words.groupBy("document").agg(
        sort_array(collect_list(struct("number", "literal"))).alias("words")
    )

    def entry(word: Column, index: Column) -> Column:
        first_free = coalesce(get("words", index - 1)["number"] + 1, lit(0))
        n_full = word["number"] - first_free
        return struct(n_full.alias("n_full"), word["literal"].alias("literal"))

    return listed.select("document", transform("words", entry).alias("keep_bitmap"))


def _filter_text_by_bitmap(text: Column, bitmap: Column) -> Column:
    def expand(entry: Column) -> Column:
        full = array_repeat(lit(_KEEP_ALL_MASK).cast("long"), entry["n_full"])
        return array_append(full, entry["literal"])

    def join_kept(words: Column) -> Column:
        def stays(_: Column, position: Column) -> Column:
            word = coalesce(
                get(words, _bitmap_word_index(position)), lit(_KEEP_ALL_MASK)
            )
            return bit_get(word, position % _WORD_BITS) == 1

        return array_join(F.filter(_split_lines(text), stays), "\n")

    # Passing the words through an array of one element expands them once, not once per line.
    kept = transform(array(flatten(transform(bitmap, expand))), join_kept)[0]
    return when(bitmap.isNull(), text).otherwise(kept)


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per input row: the ``row`` as a struct, ``n_lines``, ``n_dropped`` and ``kept_text``.

    A text that loses nothing is unchanged, even if it is null. An empty table gives no rows.
    """
    text = col("row.text")
    bitmap = col("keep_bitmap")
    n_dropped = aggregate(
        bitmap,
        lit(0),
        lambda total, entry: total + bit_count(bitwise_not(entry["literal"])),
    )
    return (
        with_document_key(documents)
        .join(bitmaps, "document", "left")
        .select(
            "row",
            size(_split_lines(text)).cast("long").alias("n_lines"),
            coalesce(n_dropped, lit(0)).cast("long").alias("n_dropped"),
            _filter_text_by_bitmap(text, bitmap).alias("kept_text"),
        )
    )


def drop_shared_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Every row, with the lines that :func:`keep_bitmaps` drops cut from ``text``.

    A document that loses all its lines stays, with an empty text. If there is a column ``n_chars``,
    it becomes the new length wherever the text changes.
    """
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in documents.columns:
        length = when(col("n_dropped") > 0, F.length("kept_text"))
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    applied = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_chars, min_documents)
    )
    return applied.select(row.alias("row")).select("row.*")
