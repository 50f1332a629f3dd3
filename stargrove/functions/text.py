"""Tokenization of review text into words and bigrams."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collate,
    concat,
    expr,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    rtrim,
    sha2,
    size,
    split,
    unhex,
    when,
    zip_with,
)

from stargrove.functions.numbers import as_column

# Negation words and the suffix of negative contractions.
NEGATIONS = ("no", "nor", "not", "cannot")
NEGATING_SUFFIX = "n't"


def words(text: Column | str) -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    Leading and consecutive separators produce empty tokens, which the models treat as ordinary
    terms. Trailing separators do not. An empty string yields one empty token, and a
    whitespace-only string yields no tokens.
    """
    text = as_column(text)
    # The UNICODE collation lowercases using the root locale rather than the executor's locale.
    lowered = lower(collate(text, "UNICODE")).cast("string")
    tokens = split(rtrim(regexp_replace(lowered, r"[\t-\r]", " ")), " ")
    return when(text.rlike(r"\A\s++\z"), array()).otherwise(tokens)


def remove_words(column_name: str, stop_words: Sequence[str]) -> Column:
    """Remove ``stop_words`` from an array column, preserving order and duplicates."""
    if not stop_words:
        return col(column_name)
    # Build a single SQL expression, since ``isin`` makes several JVM calls per word.
    # Hexadecimal literals need no escaping, regardless of the words or the parser settings.
    sql_literals = ", ".join(
        f"CAST(X'{word.encode().hex()}' AS STRING)" for word in stop_words
    )
    return expr(f"filter(`{column_name}`, word -> word NOT IN ({sql_literals}))")


def exclude_negations(stop_words: Sequence[str]) -> list[str]:
    """Return the stop words without negations, so that phrases like "not good" are preserved."""
    return [
        w for w in stop_words if w not in NEGATIONS and not w.endswith(NEGATING_SUFFIX)
    ]


def bigrams(unigrams: Column | str) -> Column:
    """Join each pair of adjacent tokens with a single space."""
    return _map_adjacent_pairs(unigrams, _join_with_space)


def negated_bigrams(unigrams: Column | str) -> Column:
    """Return the bigrams that consist of a negation followed by a non-empty token."""

    def join_if_negated(first: Column, second: Column) -> Column:
        is_negation = first.isin(*NEGATIONS) | first.endswith(NEGATING_SUFFIX)
        return when(is_negation & (second != ""), _join_with_space(first, second))

    return array_compact(_map_adjacent_pairs(unigrams, join_if_negated))


def word_count(text: Column | str) -> Column:
    """Count the non-empty words."""
    return regexp_count(text, lit(r"\S++"))


def fingerprint(text: Column | str) -> Column:
    """Return a SHA-256 digest to use in place of the text in shuffles and streaming state."""
    return unhex(sha2(text, 256))


def _map_adjacent_pairs(
    unigrams: Column | str, combine: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = greatest(size(unigrams) - 1, lit(0))
    return zip_with(
        F.slice(unigrams, 1, num_pairs), F.slice(unigrams, 2, num_pairs), combine
    )


def _join_with_space(first: Column, second: Column) -> Column:
    return concat(first, lit(" "), second)
