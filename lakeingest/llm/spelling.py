"""Spelling variants of words, found by sorting all rotations of every word.

A word is marked with a terminator and turned into each of its rotations.  The
edited character of a pair of variants stands at the end of one rotation, so
leaving it off makes the rest of both words equal: words that differ by a
replacement share this prefix, and a word that lacks the character has the
prefix as a whole rotation.  One pass over the sorted rotations meets all of
them side by side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeingest.llm.arrow_text import bounded_slices
from lakeingest.operators.ids import assign_ids

# Latin letters with and without accents.
WORD = r"[A-Za-zÀ-ÿ]+"
TERMINATOR = "\0"
SLICE_BYTES = 1 << 20
HELD_WORDS = 200_000
BATCH_ROWS = 1 << 15
# Rotations of longer words stand in the table as hashes, so that a word takes no more than a few times its length.
LONG_ROTATION = 64
_PRIME, _BASE = (1 << 127) - 1, 0x5DEECE66D1234567


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = WORD) -> DataFrame:
    """(word, n long): how often each word occurs in all texts together, A to Z in lower case.  Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = re.compile(pattern), Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for part in bounded_slices(batches, "text", SLICE_BYTES):
            for text in part.column(0).to_pylist():
                # As bytes, only A to Z have a lower case.
                held.update(words.findall((text or "").encode().lower().decode()))
            if len(held) >= HELD_WORDS:
                yield counted()
                held.clear()
        yield counted()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _windows(symbols: str, size: int, first: int, last: int) -> Iterator[str]:
    """The parts of ``symbols`` of one size beginning at ``first`` to ``last``, long ones as a hash."""
    if size <= LONG_ROTATION:
        yield from (symbols[i : i + size] for i in range(first, last + 1))
        return
    value, top = 0, pow(_BASE, size - 1, _PRIME)
    for symbol in symbols[first : first + size]:
        value = (value * _BASE + ord(symbol) + 1) % _PRIME
    yield str(value)
    for i in range(first, last):
        value = ((value - (ord(symbols[i]) + 1) * top) * _BASE + ord(symbols[i + size]) + 1) % _PRIME
        yield str(value)


def rotations(word: str) -> Iterator[tuple[int, str, bool, bool]]:
    """(place of the terminator, symbols, whole, first) of a word's whole rotations and of those without their last character.

    ``first`` is false if the character left off repeats the one before it, so
    that of several ways to delete a character only one counts.
    """
    size, twice = len(word), (word + TERMINATOR) * 2
    for i, symbols in enumerate(_windows(twice, size + 1, 0, size)):
        yield size - i, symbols, True, False
    for i, symbols in enumerate(_windows(twice, size, 1, size), 1):
        yield size - i, symbols, False, i == 1 or word[i - 1] != word[i - 2]


def _rotation_table(words: DataFrame) -> DataFrame:
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (*rotation, number, n)
                for number, word, n in zip(*(column.to_pylist() for column in batch.columns))
                for rotation in rotations(word)
            )
            for block in batched(rows, BATCH_ROWS):
                yield pa.record_batch([pa.array(column) for column in zip(*block)], names)

    names = ["place", "symbols", "whole", "first", "id", "n"]
    return words.select("id", "word", "n").mapInArrow(rotate, "place long, symbols string, whole boolean, first boolean, id long, n long")


def _neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best struct) of every word with a near word; ``best`` is the most frequent of these.

    Words that share a prefix differ in one character, so there are no more of
    them than letters.  Each gets one row for all the others, never a row a pair.
    """
    ranked = Window.partitionBy("place", "symbols").orderBy(F.desc("n"), "id")
    shared = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct((-F.col("n")).alias("least"), "id")
    scanned = _rotation_table(words).select(
        "id",
        "whole",
        "first",
        F.count("*").over(shared).alias("together"),
        F.max("whole").over(shared).alias("shorter"),
        F.count_if("first").over(shared).alias("longer"),
        F.when(F.row_number().over(ranked) == 1, F.lead(one).over(ranked)).otherwise(F.first(one).over(shared)).alias("best"),
    )
    replaced = F.col("together") - F.col("shorter").cast("long") - 1
    n_near = F.when(F.col("whole"), F.col("longer")).otherwise(replaced + (F.col("shorter") & F.col("first")).cast("long"))
    return scanned.where("together > 1").groupBy("id").agg(F.sum(n_near).alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (id, form) links to their ends: (id, root).  Every round doubles the steps taken."""
    reached = forms.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        ahead = reached.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        ahead = ahead.checkpoint()
        reached = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Find for every word the more frequent word that it is a variant of.

    ``words`` has distinct words in ``word`` and their frequencies in ``n``; rows
    with a null in either take no part.  Words are near if they differ by one
    inserted, deleted or replaced character.  Returns (word, form, root, n,
    n_near, form_n): ``form`` is the near word of the highest n, ties to the
    smaller in code-point order, if it is at least ``ratio`` times as frequent;
    ``root`` is where the forms of forms end, the word itself if it has none.
    Words may be of any length.
    """
    usable = words.select("word", F.col("n").cast("long").alias("n")).where("word is not null and n is not null")
    numbered = assign_ids(usable, [F.col("word")], "id").checkpoint()
    near = _neighbours(numbered).select("id", "n_near", F.col("best.id").alias("form"), (-F.col("best.least")).alias("form_n"))
    judged = numbered.join(near, "id", "left").withColumn("follows", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))).checkpoint()
    roots = _roots(judged.where("follows").select("id", "form"))
    forms = judged.where("follows").select("id", "form", "form_n").join(roots, "id")
    names = numbered.select(F.col("id").alias("named"), F.col("word").alias("name"))
    for link in ("form", "root"):
        forms = forms.join(names.select(F.col("named").alias(link), F.col("name").alias(f"{link}_word")), link)
    return judged.drop("form", "form_n").join(forms, "id", "left").select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )
