"""Compression-based language identification.

Each language has a zstandard raw-content dictionary: plain sample text that the compressor can
back-reference. The full text is compressed with every dictionary, and the language with the
smallest output is predicted. No text is shuffled; only the dictionaries are broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from threadtone.llm.batches import map_values
from threadtone.llm.columns import document_id_as_long, text_bytes, text_or_empty
from threadtone.runtime import materialize

UNDETERMINED = "und"
MIN_MARGIN = 0.02
EXCERPT_CHARS = 128
# Sample size limit across all languages, which caps the dictionaries at 64 MB.
MAX_SAMPLE_ROWS = 131_072
COMPRESSION_LEVEL = 5
# A long text mostly back-references itself, which would mask the differences between languages.
# It is therefore compressed in independent chunks, whose compressed sizes are summed.
CHUNK_BYTES = 1024

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageDictionaries:
    """The sample text used as the compression dictionary for each language."""

    samples: dict[str, bytes]


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def learn_dictionaries(
    labeled: DataFrame, rows_per_language: int = 2048, seed: int = 0
) -> LanguageDictionaries:
    """Build dictionaries from a bounded random sample of rows with ``text`` and ``lang``.

    Takes one excerpt from each of up to ``rows_per_language`` rows, or fewer if the total across
    languages would exceed ``MAX_SAMPLE_ROWS``. Rows with no language or no letters are ignored, and
    duplicate texts count once. The sample does not depend on row order.
    """
    valid_rows = labeled.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string").alias("lang"),
        xxhash64(text_or_empty(), lit(seed)).alias("draw"),
        text_or_empty().alias("text"),
    )
    language_counts = materialize(
        valid_rows.groupBy("lang").agg(approx_count_distinct("draw").alias("n_rows"))
    )
    n_languages = language_counts.count()
    if n_languages > MAX_SAMPLE_ROWS:
        raise ValueError(
            f"lang has {n_languages} values, which is too many to be languages."
        )
    quota = min(rows_per_language, MAX_SAMPLE_ROWS // max(n_languages, 1))

    # Downsample to about twice the quota first, so one task does not get all of a large language.
    downsampled = valid_rows.join(broadcast(language_counts), "lang").where(
        pmod("draw", "n_rows") < 2 * quota
    )
    start = 1 + pmod(F.hash("draw"), greatest(length("text") - EXCERPT_CHARS, lit(1)))
    excerpts = downsampled.select(
        "lang",
        "draw",
        substring("text", start, EXCERPT_CHARS).cast("binary").alias("excerpt"),
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    sample = excerpts.select("lang", rank.alias("place"), "excerpt").where(
        col("place") <= quota
    )

    excerpts_by_language: dict[str, list[bytes]] = {}
    for language, _, excerpt in sorted(sample.collect()):
        excerpts_by_language.setdefault(language, []).append(excerpt)
    return LanguageDictionaries(
        {language: b" ".join(parts) for language, parts in excerpts_by_language.items()}
    )


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(sample),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_classifier(
    samples: dict[str, bytes], min_margin: float
) -> Callable[[bytes | None], tuple]:
    compressors = {
        language: _compressor(sample) for language, sample in samples.items()
    }

    def classify(text: bytes | None) -> tuple[str, float, bool]:
        if not text or not compressors:
            return UNDETERMINED, 0.0, True
        chunks = [
            text[start : start + CHUNK_BYTES]
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        (best_size, language), *alternatives = sorted(
            (sum(len(compressor.compress(chunk)) for chunk in chunks), language)
            for language, compressor in compressors.items()
        )
        margin = 1 - best_size / alternatives[0][0] if alternatives else 1.0
        return language, margin, margin < min_margin

    return classify


def _predict_language(
    spark: SparkSession, model: LanguageDictionaries, min_margin: float
) -> Column:
    broadcast_samples = spark.sparkContext.broadcast(model.samples)
    text = when(_has_letter(), text_bytes())
    return map_values(
        text,
        lambda: _build_classifier(broadcast_samples.value, min_margin),
        _PREDICTION_SCHEMA,
    )


def identify_languages(
    documents: DataFrame, model: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` per row, based only on its text.

    ``score`` is the margin: the fraction of bytes the best dictionary saves over the second best,
    or 1 if the model has only one language. Rows below ``min_margin`` are rejected but still get a
    prediction; ties are broken by language name. If the text is null or has no letters, or the
    model has no languages, the row is labelled ``und`` with score 0 and rejected.
    Null ids and duplicate rows are processed normally, and an empty input returns no rows.
    """
    prediction = _predict_language(documents.sparkSession, model, min_margin)
    return documents.select(document_id_as_long(), prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows rejected by :func:`identify_languages` and return the rest unchanged."""
    return documents.where(
        ~_predict_language(documents.sparkSession, model, min_margin)["rejected"]
    )
