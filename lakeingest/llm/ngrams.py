"""Hashed character n-grams and words of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_FACTOR = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def _slots(hashes: np.ndarray, seed: int, bits: int) -> np.ndarray:
    mixed = (hashes ^ np.uint32(seed * 0x85EBCA6B & 0xFFFFFFFF)) * _SPREAD
    mixed ^= mixed >> np.uint32(15)
    return (mixed * _SPREAD) >> np.uint32(32 - bits)


def hashed_features(
    texts: Sequence[str], orders: Sequence[int], bits: int, words: bool, across_words: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text number, slot) arrays, one pair per n-gram length and two for whole words.

    The second pair for words marks, in a slot of its own, each word that
    repeats the word before it.
    Slots are hashes of ``bits`` bits.  An n-gram may begin or end with white
    space; only ``across_words`` lets white space stand inside it.  No n-gram
    spans two texts.  Texts without characters yield nothing.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    if not len(codes):
        return
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    space = codes <= 32
    inner = np.zeros(len(codes), bool)  # a space stands inside the n-gram beginning here
    hashes = codes.copy()
    if 1 in orders:
        yield owner, _slots(hashes, 1, bits)
    for n in range(2, max(orders, default=1) + 1):
        if len(codes) < n:
            break
        hashes = hashes[:-1] * _FACTOR + codes[n - 1 :]
        if n > 2:
            inner = inner[: len(hashes)] | space[n - 2 : n - 2 + len(hashes)]
        if n in orders:
            fits = owner[: len(hashes)] == owner[n - 1 :]
            if not across_words:
                fits &= ~inner[: len(hashes)]
            yield owner[: len(hashes)][fits], _slots(hashes[fits], n, bits)
    if words:
        fresh = np.ones(len(codes), bool)  # the first character of a word, a text or white space
        fresh[1:] = (space[1:] != space[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(fresh)
        place = np.arange(len(codes), dtype=np.uint32) - np.repeat(starts, np.diff(np.append(starts, len(codes)))).astype(np.uint32)
        mixed = (codes + place * _SPREAD) * _FACTOR
        mixed ^= mixed >> np.uint32(13)
        sums = np.add.reduceat(mixed * _SPREAD, starts, dtype=np.uint32)
        real = ~space[starts]
        texts_of, hashes = owner[starts][real], sums[real]
        yield texts_of, _slots(hashes, 1, bits)
        again = texts_of[1:][(hashes[1:] == hashes[:-1]) & (texts_of[1:] == texts_of[:-1])]
        yield again, np.zeros(len(again), np.uint32)
