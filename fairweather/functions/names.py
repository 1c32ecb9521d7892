"""Expressions that normalize and tokenize place names for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    call_function,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    substr,
    transform,
    translate,
)

from fairweather.functions import ColumnOrName, as_column

# Lowercase Latin letters that decompose into an ASCII letter and combining accents.
_ACCENTED_LETTERS = [
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
]

# Words ignored when comparing names, so that "Tower of Arden" matches "The Arden Tower".
STOP_WORDS = ("of", "the")


def strip_accents(text: ColumnOrName) -> Column:
    """Lowercase the text and remove Latin accents."""
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
    )
    return translate(lower(text), "".join(_ACCENTED_LETTERS), base_letters)


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a name in any script into lowercase tokens without Latin accents or punctuation."""
    return regexp_extract_all(strip_accents(name), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def remove_stop_words(tokens: ColumnOrName) -> Column:
    """Remove ``STOP_WORDS`` from an array of tokens."""
    tokens = as_column(tokens)
    for stop_word in STOP_WORDS:
        tokens = array_remove(tokens, stop_word)
    return tokens


def name_words(name: ColumnOrName) -> Column:
    """Tokenize a name and remove stop words."""
    return remove_stop_words(tokenize_name(name))


def leading_words(text: ColumnOrName) -> Column:
    """Return every prefix of the text that ends before a space, followed by the full text."""
    word_counts = sequence(lit(1), size(split(text, " ")))
    return transform(
        word_counts,
        lambda count: call_function(
            "substring_index", as_column(text), lit(" "), count
        ),
    )


def character_bigrams(text: ColumnOrName) -> Column:
    """Return the distinct character bigrams of the text, padded with a space on each side."""
    padded = concat(lit(" "), text, lit(" "))
    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(transform(positions, lambda pos: substr(padded, pos, lit(2))))
