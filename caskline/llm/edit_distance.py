"""Thresholded edit distance checks. The quadratic algorithm runs only when cheaper bounds are inconclusive."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The affix filter is quadratic in the allowed edits. Above this limit, the other bounds are cheaper.
_MAX_AFFIX_EDITS = 128
# A section ends at an anchor that occurs in both texts, within _DRIFT_BYTES of its expected offset.
_SECTION_BYTES = 16
_LONGEST_SECTION_BYTES = 256
_ANCHOR_BYTES = 8
_DRIFT_BYTES = 32
_QGRAM_BYTES = 4
_HISTOGRAM_ALPHABET = string.ascii_lowercase + string.digits + " "


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance that satisfies ``min_similarity``, given the length of the longer text."""
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


def within_edit_distance(a: Column, b: Column, allowed: Column) -> Column:
    """Check whether the Levenshtein distance is at most ``allowed``, after stripping the common prefix and suffix."""

    def check_distance(stripped: Column) -> Column:
        a, b = stripped[0], stripped[1]
        return (
            F.when(_word_edit_upper_bound(a, b) <= allowed, True)
            .when(passes_segment_upper_bound(a, b, allowed), True)
            .when(~passes_affix_filter(a, b, allowed), False)
            .when(_bag_distance(a, b) > allowed, False)
            .otherwise(F.call_function("levenshtein", a, b, allowed) >= 0)
        )

    pair = F.array(a, b).cast("array<binary>")
    for from_start in (True, False):
        pair = _let(pair, _make_affix_stripper(from_start))
    return _let(pair.cast("array<string>"), check_distance)


def passes_segment_upper_bound(a: Column, b: Column, allowed: Column) -> Column:
    """Check whether the sum of per-section edit distances, a cheap upper bound, is at most ``allowed``.

    Passing implies ``within_edit_distance``, and almost all near-duplicates pass. The sum is an upper bound for any
    choice of split points, and splitting where the texts match keeps it tight.
    """

    def check_bound(pair: Column) -> Column:
        def slice_text(side: int, start: Column, size: Column | int) -> Column:
            return F.substring(pair[side], start + 1, size).cast("string")

        def add_section(acc: Column, end_a: Column, end_b: Column) -> Column:
            left = slice_text(0, acc.in_a, end_a - acc.in_a)
            right = slice_text(1, acc.in_b, end_b - acc.in_b)
            cost = acc.cost + F.when(left == right, 0).otherwise(
                F.levenshtein(left, right)
            )
            return F.struct(
                end_a.alias("in_a"), end_b.alias("in_b"), cost.alias("cost")
            )

        def is_within_limits(acc: Column, end_a: Column) -> Column:
            return (acc.cost <= allowed) & (end_a - acc.in_a <= _LONGEST_SECTION_BYTES)

        def advance(acc: Column, end_a: Column) -> Column:
            anchor = slice_text(0, end_a, _ANCHOR_BYTES)
            expected = acc.in_b + end_a - acc.in_a
            start = F.greatest(expected - _DRIFT_BYTES, acc.in_b)
            window = slice_text(
                1, start, expected - start + _DRIFT_BYTES + _ANCHOR_BYTES
            )
            match_offset = start + F.octet_length(
                F.call_function("substring_index", window, anchor, F.lit(1))
            )
            end_b = F.when(
                slice_text(1, expected, _ANCHOR_BYTES) == anchor, expected
            ).otherwise(match_offset)
            is_valid_anchor = (
                end_a + _ANCHOR_BYTES <= lengths[0]
            ) & ~_is_continuation_byte(pair[0], end_a + 1)
            can_split = (
                is_within_limits(acc, end_a) & is_valid_anchor & window.contains(anchor)
            )
            return F.when(
                can_split, _let(end_b, lambda end_b: add_section(acc, end_a, end_b))
            ).otherwise(acc)

        def finish(acc: Column) -> Column:
            return is_within_limits(acc, lengths[0]) & (
                add_section(acc, *lengths).cost <= allowed
            )

        lengths = F.length(pair[0]), F.length(pair[1])
        initial = F.struct(*[F.lit(0).alias(name) for name in ("in_a", "in_b", "cost")])
        return F.aggregate(
            F.sequence(F.lit(0), lengths[0], F.lit(_SECTION_BYTES)),
            initial,
            advance,
            finish,
        )

    return _let(F.array(a, b).cast("array<binary>"), check_bound)


def passes_qgram_filter(a: Column, b: Column, allowed: Column) -> Column:
    """Apply a positional q-gram filter that rejects mostly unrelated texts. Inputs must use one byte per character.

    There are no false negatives with respect to ``within_edit_distance``: each non-overlapping q-gram of ``a`` that
    is missing from ``b`` within the maximum shift requires a separate edit.
    """

    def check_qgrams(pair: Column) -> Column:
        def count_missing(missing: Column, start: Column) -> Column:
            window = F.substring(
                pair.b, F.greatest(start - pair.reach, F.lit(1)), allowed + _QGRAM_BYTES
            )
            is_found = window.cast("string").contains(
                F.substring(pair.a, start, _QGRAM_BYTES).cast("string")
            )
            return F.when((missing > allowed) | is_found, missing).otherwise(
                missing + 1
            )

        starts = F.sequence(F.lit(1), F.length(pair.a) + 1, F.lit(_QGRAM_BYTES))
        return F.aggregate(starts, F.lit(0), count_missing) <= allowed

    max_shift = F.shiftright(allowed + F.length(a) - F.length(b), 1)
    return _let(
        F.struct(a.alias("a"), b.alias("b"), max_shift.alias("reach")), check_qgrams
    )


def passes_affix_filter(a: Column, b: Column, allowed: Column) -> Column:
    """Apply a cheap filter that rejects texts with unrelated prefixes or suffixes.

    There are no false negatives with respect to ``within_edit_distance``: trimming the same number of characters
    from the same end of two texts never increases their distance.
    """
    trim = F.greatest(F.least(F.length(a), F.length(b)) - 2 * allowed, F.lit(0))
    prefix_ok, suffix_ok = (
        F.call_function(
            "levenshtein",
            affix(a, F.length(a) - trim),
            affix(b, F.length(b) - trim),
            allowed,
        )
        >= 0
        for affix in (F.left, F.right)
    )
    same_start = F.substring(a, 1, 4) == F.substring(b, 1, 4)
    return (allowed > _MAX_AFFIX_EDITS) | F.when(
        same_start, suffix_ok & prefix_ok
    ).otherwise(prefix_ok & suffix_ok)


def char_histogram(text: Column) -> Column:
    """Count the occurrences of each ``_HISTOGRAM_ALPHABET`` character in a text."""
    size = F.octet_length(text)
    return F.array(
        *[
            size - F.octet_length(F.replace(text, F.lit(char)))
            for char in _HISTOGRAM_ALPHABET
        ]
    )


def passes_histogram_filter(
    a: Column, b: Column, length_diff: Column, allowed: Column
) -> Column:
    """Filter a pair of texts by their ``char_histogram`` arrays. The cost is independent of text length.

    There are no false negatives with respect to ``within_edit_distance``: an edit changes at most two counts by one,
    or one count and the length.
    """
    return (
        sum(
            (F.abs(a[i] - b[i]) for i in range(len(_HISTOGRAM_ALPHABET))),
            F.abs(length_diff),
        )
        <= 2 * allowed
    )


def _word_edit_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the edit distance: the cost of rewriting each word that differs at the same position."""

    def word_cost(x: Column, y: Column) -> Column:
        space_cost = (x.isNull() | y.isNull()).cast("int")
        return F.when(x == y, 0).otherwise(
            F.greatest(F.length(x), F.length(y)) + space_cost
        )

    return F.aggregate(
        F.zip_with(F.split(a, " "), F.split(b, " "), word_cost),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _is_continuation_byte(text: Column, position: Column) -> Column:
    """Check whether the byte at ``position``, indexed as in ``substring``, is a UTF-8 continuation byte."""
    return F.substring(text, position, 1).between(b"\x80", b"\xbf")


def _bag_distance(a: Column, b: Column) -> Column:
    """Return a lower bound on the edit distance: one edit for each excess occurrence of a character in one text."""

    def add_excess(acc: Column, char: Column) -> Column:
        bytes_a, bytes_b = (
            F.octet_length(text) - F.octet_length(F.replace(text, char))
            for text in (a, b)
        )
        return acc + (
            F.greatest(bytes_a - bytes_b, F.lit(0)) / F.octet_length(char)
        ).cast("int")

    distinct_chars = F.array_remove(F.array_distinct(F.split(a, "")), "")
    return F.aggregate(
        distinct_chars, F.greatest(F.length(b) - F.length(a), F.lit(0)), add_excess
    )


def _make_affix_stripper(from_start: bool) -> Callable[[Column], Column]:
    """Return a function that strips the common prefix or suffix from a pair of UTF-8 texts.

    The affix length in bytes is found by binary search, then rounded down to a character boundary.
    """

    def strip_affix(pair: Column) -> Column:
        def extend_match(matched: Column, exponent: Column) -> Column:
            size = matched + F.call_function("shiftleft", F.lit(1), exponent)
            a, b = (
                F.substring(pair[side], F.lit(1) if from_start else -size, size)
                for side in (0, 1)
            )
            return F.when((size <= F.length(pair[0])) & (a == b), size).otherwise(
                matched
            )

        def align_to_char(size: Column, _: Column) -> Column:
            return size - (
                (size > 0)
                & _is_continuation_byte(pair[0], size + 1 if from_start else -size)
            ).cast("int")

        def drop_bytes(size: Column) -> Column:
            start = size + 1 if from_start else F.lit(1)
            return F.transform(
                pair, lambda text: F.substring(text, start, F.length(text) - size)
            )

        affix_size = F.aggregate(
            F.sequence(F.log2(F.length(pair[0]) + 1).cast("int"), F.lit(0)),
            F.lit(0),
            extend_match,
        )
        return _let(
            F.aggregate(F.lit([1, 2, 3]), affix_size, align_to_char), drop_bytes
        )

    return strip_affix


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
