"""Tokenization of raw text into words, phrases and n-gram terms.

Text is lowercased and split into raw tokens on spaces, tabs and line feeds. Links are removed from
each token, then ASCII punctuation (except ``%``) is stripped from both ends, leaving a word. A
word ends a phrase if its trailing punctuation contained a sentence mark. The terms of a text are
its words plus the bigrams and trigrams within each phrase, joined by underscores.

Normalization runs three regex passes over the whole text instead of several per token. The
patterns are anchored or possessive, so they run in linear time even on very long tokens.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    concat,
    flatten,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
    zip_with,
)

MAX_N = 3

# Punctuation that ends a phrase, and punctuation that is stripped from both ends of a token.
SENTENCE_MARKS = ".!?,;:"
TRIMMED_PUNCTUATION = string.punctuation.replace("%", "")

# A link starts at a word boundary with a scheme, a "www" prefix, or a hostname and a slash.
_SCHEME = "https?://"
_WWW = "www[0-9]{0,3}[.]"
_HOST = "[a-z0-9.-]+[.][a-z]{2,4}/"


def _escape_characters(characters: str, without: str = "") -> str:
    return "".join(
        "\\" + character for character in characters if character not in without
    )


_PUNCT = _escape_characters(TRIMMED_PUNCTUATION)
_MARK = _escape_characters(SENTENCE_MARKS)
_NON_MARK = _escape_characters(TRIMMED_PUNCTUATION, without=SENTENCE_MARKS)

# Including a letter above U+FFFF makes Java's lookbehind step over whole code points.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\N{DESERET CAPITAL LETTER LONG I}]"
_HOST_CHARACTER = "[a-z0-9.-]"
_BOUNDARY = f"(?:(?<!{_WORD_CHARACTER})(?=[a-z0-9])|(?<={_WORD_CHARACTER})(?=[.-]))"
# A host can only start at the first word boundary in a run of host characters.
_HOST_LINK = f"(?<!{_HOST_CHARACTER})((?>{_HOST_CHARACTER}*?{_BOUNDARY})){_HOST}"
_PREFIXED_LINK = f"(?<!{_WORD_CHARACTER})(?:{_SCHEME}|{_WWW})"
# Groups 1 and 2 capture the part of the token before the link.
_PIECE_WITH_LINK = f" (?=[^ ./]*+[./])([^ ]*?)(?:{_HOST_LINK}|{_PREFIXED_LINK})[^ ]*"

_LEADING_PUNCTUATION = f" [{_PUNCT} ]++"
# Trailing punctuation and the next space. Group 1 captures the space if there is a sentence mark.
_TRAILING_PUNCTUATION = f"[{_PUNCT}](?<![{_PUNCT}]{{2}})(?:(?<=[{_NON_MARK}])[{_NON_MARK}]*+ |[{_PUNCT}]*+( ))"
_WORD_OR_MARK = f"[^{_PUNCT} ](?:[^ ]*[^{_PUNCT} ])?|[{_MARK}]"

# (pattern, replacement) pairs, applied in order to normalize lowercased, space-padded text.
_REMOVE_LINKS = (_PIECE_WITH_LINK, " $1$2")
_TRIM_LEADING = (_LEADING_PUNCTUATION, " ")
_TRIM_TRAILING = (_TRAILING_PUNCTUATION, " $1")
CLEANING_PASSES = (_REMOVE_LINKS, _TRIM_LEADING, _TRIM_TRAILING)


def _lowercase_and_pad(text: Column) -> Column:
    """Lowercase the text and ensure every token has a space on both sides."""
    space = lit(" ")
    single_line = replace(replace(lower(text), lit("\n"), space), lit("\t"), space)
    return concat(space, single_line, space)


def _may_contain_link(text: Column) -> Column:
    return text.contains("/") | lower(text).contains("www")


def _normalize_and_remove_links(text: Column) -> Column:
    padded = _lowercase_and_pad(text)
    links_removed = regexp_replace(padded, *_REMOVE_LINKS)
    return when(_may_contain_link(text), links_removed).otherwise(padded)


def _strip_leading_punctuation(text: Column) -> Column:
    return regexp_replace(_normalize_and_remove_links(text), *_TRIM_LEADING)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def without_links(text: Column) -> Column:
    """Return the lowercased tokens with links removed, joined by single spaces."""
    return trim(regexp_replace(_normalize_and_remove_links(text), "  +", " "))


def link_count(text: Column) -> Column:
    """Count the tokens that contain a link."""
    n_links = regexp_count(_lowercase_and_pad(text), lit(_PIECE_WITH_LINK))
    return when(~_may_contain_link(text), 0).otherwise(n_links)


def tokens(text: Column) -> Column:
    """Return the words in order, each followed by its trailing sentence marks."""
    return regexp_extract_all(_strip_leading_punctuation(text), lit(_WORD_OR_MARK), 0)


def normalize_text(text: Column) -> Column:
    """Normalize text to words surrounded by spaces, with an extra space at each phrase boundary.

    All n-gram code expects this format. ``"Hi, (new) World"`` becomes ``" hi  new world "``.
    """
    return regexp_replace(_strip_leading_punctuation(text), *_TRIM_TRAILING)


def words(cleaned: Column) -> Column:
    """Split the output of :func:`normalize_text` into words."""
    return array_remove(split(cleaned, " "), "")


def word_slots(cleaned: Column) -> Column:
    """Split the output of :func:`normalize_text` into words, with nulls between phrases."""
    return transform(split(cleaned, " "), lambda word: when(word != "", word))


def ngram_slots(slots: Column, max_n: int = MAX_N) -> Column:
    """Return n-grams by start slot for n from 1 to ``max_n``; null across phrase boundaries."""

    def build_ngrams(ngrams: Column, unigrams: Column, n: int) -> Column:
        if n == max_n:
            return array(ngrams)
        next_words = F.slice(unigrams, n + 1, size(unigrams))
        next_ngrams = zip_with(
            ngrams, next_words, lambda ngram, word: concat(ngram, lit("_"), word)
        )
        return concat(
            array(ngrams),
            _evaluate_once(next_ngrams, lambda col: build_ngrams(col, unigrams, n + 1)),
        )

    return _evaluate_once(
        slots, lambda col: when(col.isNotNull(), build_ngrams(col, col, 1))
    )


def slots_to_terms(slots: Column, max_n: int = MAX_N) -> Column:
    """Return unigrams, then bigrams, then trigrams, each in text order and including duplicates."""
    return array_compact(flatten(ngram_slots(slots, max_n)))


def terms(text: Column, max_n: int = MAX_N) -> Column:
    """Extract terms from raw text; null for null text and empty for text without words."""
    return slots_to_terms(word_slots(normalize_text(text)), max_n)
