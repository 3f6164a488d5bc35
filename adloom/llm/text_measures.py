"""Counts of words, symbols and repetition in a text, as expressions that need no shuffle and no Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.evaluation import let
from adloom.llm.corpus import WHITESPACE_CHARS

# The character classes, the largest first: lower-case and caseless letters, white space, capitals, sentence
# punctuation and digits. Whatever is left forms one more class.
_CHARACTER_CLASSES = (
    r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    WHITESPACE_CHARS,
    r"\p{Lu}\p{Lt}",
    r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}",
    r"\p{N}",
)
N_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
SPACE_CLASS = _CHARACTER_CLASSES.index(WHITESPACE_CHARS)

_WINDOW_WORDS = 3
_POSITION_BITS = 31


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def count_char_classes(text: Column) -> Column:
    """How many characters of each class a text has. Each class is counted in what the ones before it left over."""

    def counts(rest: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return F.array(F.length(rest))
        return let(
            F.regexp_replace(rest, f"[{classes[0]}]+", ""),
            lambda left: F.concat(
                F.array(F.length(rest) - F.length(left)), counts(left, classes[1:])
            ),
        )

    return counts(text, _CHARACTER_CLASSES)


def n_symbols(text: Column) -> Column:
    """How many characters are one of ``#*$%&|<>``."""
    return F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))


def count_duplicate_lines(text: Column) -> Column:
    """How many lines hold a word and equal an earlier line."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more. ``words`` must be cheap to refer to.

    Windows are first sorted as numbers, a hash above the window's place. Only those whose hash recurs are sorted
    again by their words, which makes the count exact.
    """

    def window(place: Column) -> list[Column]:
        return [words[place + step if step else place] for step in range(_WINDOW_WORDS)]

    def hashed(place: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(place)), _POSITION_BITS).bitwiseOR(
            place.cast("long")
        )

    def spelled(key: Column) -> Column:
        place = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(place)).alias("words"), place.alias("place")
        )

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), hashed)
    suspects = _find_duplicates_by_key(
        keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    repeated = _find_duplicates_by_key(
        F.transform(suspects, spelled), lambda entry: entry.words
    )
    covered = F.flatten(
        F.transform(
            repeated,
            lambda entry: F.sequence(entry.place, entry.place + _WINDOW_WORDS - 1),
        )
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The elements that share their ``key``, which leads their sort order, with another."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: (key(value) == key(F.get(ordered, at - 1)))
            | (key(value) == key(F.get(ordered, at + 1))),
        )

    return let(F.sort_array(values), with_equal_neighbour)
