"""Text quality statistics that measure how closely a text resembles prose, as a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tabulon.llm.columns import WORD_PATTERN, bind_once, index_range

# Characters that are common in markup, menus and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


def _split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace. Splitting on one literal character is several times faster than using a regex."""
    for whitespace_char in "\t\n\x0b\x0c\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def _keep_characters(text: Column, characters: str) -> Column:
    return regexp_replace(text, f"[^{characters}]+", "")


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the values and return those that share a key with an adjacent value. A value may be returned twice."""

    def select_duplicates(sorted_values: Column) -> Column:
        match_indices = F.filter(
            index_range(size(sorted_values) - 1),
            lambda i: key(sorted_values[i]) == key(sorted_values[i + 1]),
        )
        return flatten(
            transform(
                match_indices, lambda i: array(sorted_values[i], sorted_values[i + 1])
            )
        )

    return bind_once(sort_array(values), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words that belong to a repeated trigram.

    Trigrams are first sorted as longs, with a hash in the high 32 bits and the position in the low 32 bits. Only
    those with matching hashes are sorted again as strings, to rule out collisions.
    """

    def encode_trigram(pos: Column) -> Column:
        return shiftleft(
            xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32
        ).bitwiseOR(pos)

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(2**32 - 1).cast("int")
        trigram = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(trigram.alias("window"), pos.alias("place"))

    codes = transform(index_range(size(words) - 2), encode_trigram)
    candidates = array_distinct(
        _find_duplicates_by_key(codes, lambda code: shiftright(code, 32))
    )
    positions = array_distinct(
        _find_duplicates_by_key(
            transform(candidates, decode_trigram), lambda trigram: trigram["window"]
        )["place"]
    )
    return size(
        array_distinct(
            flatten(transform(positions, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of `STATISTICS` for a non-null text. Words are delimited by ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`, `n_capitals`, `n_digits`: the number of characters in `SYMBOLS`, A-Z and 0-9, respectively.
    - `n_lines`, `n_dup_lines`: the number of non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: the number of words in repeated trigrams, including the first occurrence.
    """

    def build_statistics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        filtered_chars = parts["marked"]
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(_keep_characters(filtered_chars, SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(words, _count_repeated_words),
            "n_lines": size(lines),
            "n_capitals": length(_keep_characters(filtered_chars, "A-Z")),
            "n_digits": length(_keep_characters(filtered_chars, "0-9")),
        }
        return struct(*(stats[name].cast("long").alias(name) for name in STATISTICS))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    filtered_chars = _keep_characters(text, f"A-Z0-9{SYMBOLS}")
    return bind_once(
        struct(
            _split_on_whitespace(text).alias("words"),
            lines.alias("lines"),
            filtered_chars.alias("marked"),
        ),
        build_statistics,
    )
