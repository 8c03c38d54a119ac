"""Longest-common-subsequence length as Spark SQL higher-order functions (bit-parallel).

The shorter string of a pair is turned once into a map from each of its
characters to a bit mask of the positions where it occurs, split into 62-bit
words.  The longer string is then scanned one character at a time with the
bit-vector recurrence of Crochemore et al. (2001) in the form
``U = V & M[c]; V = (V + U) | (V & ~U)``, carrying between words; the LCS
length is the number of zero bits left in ``V``.  The work per pair is one
pass over the longer string per word, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 62
_FULL_WORD = (1 << WORD_BITS) - 1


def _words(length: str) -> str:
    return f"(({length} + {WORD_BITS - 1}) div {WORD_BITS})"


def _word_mask(length: str, w: str) -> str:
    """Bits in use in word ``w`` of a string of ``length`` characters."""
    last = f"(shiftleft(1L, {length} - {WORD_BITS} * ({_words(length)} - 1)) - 1)"
    return f"IF({w} < {_words(length)} - 1, {_FULL_WORD}L, {last})"


def char_masks(chars: str, length: str) -> Column:
    """SQL for map<char, array<bigint>>: per character, the bit words of its positions."""
    return F.expr(
        f"""IF({length} = 0, map(), map_from_entries(transform(array_distinct({chars}), c -> struct(c,
              transform(sequence(0, {_words(length)} - 1), w ->
                aggregate(sequence(0, least({WORD_BITS - 1}, {length} - 1 - {WORD_BITS} * w)), 0L,
                  (acc, b) -> IF({chars}[{WORD_BITS} * w + b] = c, acc | shiftleft(1L, b), acc)))))))"""
    )


def lcs_length(masks: str, length: str, other_chars: str) -> Column:
    """SQL for the LCS length of the string described by (``masks``, ``length``) and ``other_chars``."""
    k = _words(length)
    step = f"""aggregate(sequence(0, {k} - 1),
                 named_struct('w', cast(array() AS array<bigint>), 'carry', 0L),
                 (acc, i) -> named_struct(
                   'w', concat(acc.w, array(
                          ((v[i] + (v[i] & coalesce(try_element_at({masks}, c)[i], 0L)) + acc.carry)
                            & {_word_mask(length, 'i')})
                          | (v[i] & ~(v[i] & coalesce(try_element_at({masks}, c)[i], 0L))))),
                   'carry', shiftright(v[i] + (v[i] & coalesce(try_element_at({masks}, c)[i], 0L)) + acc.carry,
                                       {WORD_BITS})),
                 acc -> acc.w)"""
    start = f"transform(sequence(0, {k} - 1), i -> {_word_mask(length, 'i')})"
    final = f"aggregate({other_chars}, {start}, (v, c) -> {step})"
    multi = f"{length} - aggregate({final}, 0, (n, x) -> n + bit_count(x))"
    # One word (the usual case): the same recurrence on a single bigint.
    mask = f"(shiftleft(1L, {length}) - 1)"
    m = f"coalesce(try_element_at({masks}, c)[0], 0L)"
    step1 = f"((v + (v & {m})) | (v & ~{m})) & {mask}"
    single = f"{length} - bit_count(aggregate({other_chars}, {mask}, (v, c) -> {step1}))"
    return F.expr(f"CASE WHEN {length} = 0 THEN 0 WHEN {length} <= {WORD_BITS} THEN {single} ELSE {multi} END")


def similarity_score(lcs: Column, len_a: Column, len_b: Column) -> Column:
    """round-half-up(200 * lcs / (len_a + len_b)) in exact integer arithmetic."""
    n = len_a + len_b
    return ((F.lit(400) * lcs + n) / (F.lit(2) * n)).cast("long").cast("int")
