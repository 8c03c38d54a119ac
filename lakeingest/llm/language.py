"""Language identification with string kernels.

Two texts are alike by the character n-grams of several lengths that occur in
both (a blended spectrum of presence, not counts), normalised by how many each
has.  Long texts are looked at in pieces, and the average over all pieces counts:
as a whole they would have nearly every n-gram, whatever their language.  Kernel
ridge regression, one per language against the rest, runs on the kernel values
with a set of landmark texts (the Nyström approximation).
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeingest.llm.arrow_text import bounded_slices
from lakeingest.llm.ngrams import hashed_features

ORDERS = (1, 2, 3, 4)
BITS = 14
# The n-grams of a piece fill a quarter of the slots at most.
PIECE_CHARS = 1 << BITS - 4
SLICE_BYTES = 1 << 20
BLOCK_ROWS = 128
DRAWS = 1 << 20
LARGEST_LANGUAGES = 10_000
UNDETERMINED = "und"


def _pieces(texts: list[str]) -> Iterator[tuple[int, float, str]]:
    """(text number, share of the text, piece), the pieces of a text being about equally long.

    A piece runs on into the next, so that every n-gram is whole in one of them.
    """
    for number, text in enumerate(texts):
        text = text.lower()
        count = -(-len(text) // PIECE_CHARS) or 1
        for i in range(count):
            start, end = len(text) * i // count, len(text) * (i + 1) // count
            yield number, 1 / count, text[start : end + max(ORDERS) - 1]


def _presence(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (text numbers, rows), a row per piece: which hashed n-grams occur in it, as a unit row times its share."""
    for block in batched(_pieces(texts), BLOCK_ROWS):
        numbers, shares, pieces = zip(*block)
        present = np.zeros((len(pieces), 1 << BITS), np.float32)
        for owner, slots in hashed_features(pieces, ORDERS, BITS, words=False, across_words=True):
            present[owner, slots] = 1
        present *= (np.array(shares, np.float32) / np.sqrt(np.maximum(present.sum(axis=1), 1)))[:, None]
        yield np.array(numbers), present


def _kernel(texts: list[str], landmarks: np.ndarray) -> np.ndarray:
    kernel = np.zeros((len(texts), len(landmarks)), np.float32)
    for numbers, rows in _presence(texts):
        np.add.at(kernel, numbers, rows @ landmarks.T)
    return kernel


@lru_cache(maxsize=None)
def _script(letter: str) -> str:
    """The script a letter belongs to: the first word of its Unicode name."""
    return unicodedata.name(unicodedata.normalize("NFKC", letter)[0], "").partition(" ")[0]


def _scripts(text: str | None) -> list[str]:
    """The script of each distinct letter of a text."""
    return [_script(c) for c in set(text or "") if c.isalpha()]


@dataclass(frozen=True)
class LanguageModel:
    """``landmarks`` has a row per landmark text, the average of its pieces, ``weights`` a column per entry of ``languages``.

    ``scripts`` are those in which the languages are written.
    """

    landmarks: np.ndarray
    weights: np.ndarray
    languages: tuple[str, ...]
    scripts: frozenset[str]

    def classifier(self):
        """A column function from text to struct(lang string, score double, known_script boolean).

        The language with the highest regression value wins, ties to the
        smaller name; the score is that value brought into 0 to 1.  Null texts,
        texts without a letter, and every text if nothing was learned, are
        ``und`` with score 0.  ``known_script`` is false for these, and for texts
        most of whose distinct letters are of other scripts than the languages':
        they are in none of the languages, whichever is the likeliest.
        """

        def judge(texts: list[str | None]) -> tuple[list[str], np.ndarray, list[bool]]:
            values = _kernel([t or "" for t in texts], self.landmarks) @ self.weights
            best = values.argmax(axis=1)
            scores = np.clip(values[np.arange(len(texts)), best].astype(float), 0, 1)
            letters = [[s in self.scripts for s in _scripts(t)] for t in texts]
            known = [bool(own) and 2 * sum(own) >= len(own) for own in letters]
            named = [self.languages[b] if own else UNDETERMINED for b, own in zip(best, letters)]
            return named, np.where([bool(own) for own in letters], scores, 0.0), known

        @F.arrow_udf("struct<lang: string, score: double, known_script: boolean>")
        def classify(texts: pa.Array) -> pa.Array:
            langs, scores, known = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [False] * len(texts)
            if self.languages:
                done = 0
                for part in bounded_slices([pa.record_batch([texts], ["text"])], "text", SLICE_BYTES):
                    span = slice(done, done + part.num_rows)
                    langs[span], scores[span], known[span] = judge(part.column(0).to_pylist())
                    done += part.num_rows
            columns = [pa.array(langs, pa.string()), pa.array(scores), pa.array(known, pa.bool_())]
            return pa.StructArray.from_arrays(columns, ["lang", "score", "known_script"])

        return classify


def train_language(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = 3000,
    max_each: int = 1000,
    max_landmarks: int = 96,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Learn from the texts of ``docs`` whose language is given.

    At most ``max_rows`` texts are used, taken in turn from every language by
    the hash of their id, ``max_each`` of one language at most; the first
    ``max_landmarks`` are the landmarks.  Only these landmarks and one kernel row
    per text reach the driver.  Rows with a null id, text or language, and texts
    without a letter, are left out.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # Of a language with many texts, only a share drawn by the hash is ranked.  The sizes are broadcast, so that
    # the others are dropped before the shuffle; languages beyond the largest are ranked whole.
    sizes = docs.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n"))
    largest = F.broadcast(sizes.orderBy(F.desc("n"), "lang").limit(LARGEST_LANGUAGES))
    drawn = F.pmod(F.xxhash64("id"), F.lit(DRAWS)) * F.coalesce("n", F.lit(0)) < F.lit(4 * max_each * DRAWS)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = (
        usable.select("id", "lang")
        .join(largest, "lang", "left")
        .where(drawn)
        .select("id", "lang", turn.alias("turn"))
        .where(F.col("turn") <= max_each)
        .orderBy("turn", "lang")
        .limit(max_rows)
    )
    # Kept on executor disks, since choosing it reads all texts, and the landmarks and the kernel rows both need it.
    sample = usable.join(F.broadcast(chosen.select("id", "turn", "lang")), ["id", "lang"]).persist(StorageLevel.DISK_ONLY)
    try:
        return _learn(sample, max_landmarks, ridge)
    finally:
        sample.unpersist()


def _learn(sample: DataFrame, max_landmarks: int, ridge: float) -> LanguageModel:
    """Learn from a few texts with their language, the first in ``turn`` being the landmarks."""

    def averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches, "text", SLICE_BYTES):
            for text in part.column(0).to_pylist():
                average = sum(rows.sum(axis=0) for _, rows in _presence([text]))
                yield pa.record_batch([pa.array([average], pa.list_(pa.float32()))], ["row"])

    first = sample.orderBy("turn", "lang", "id").limit(max_landmarks).select("text").mapInArrow(averages, "row array<float>")
    landmarks = first.toArrow().column("row").combine_chunks().flatten().to_numpy().reshape(-1, 1 << BITS)
    if not len(landmarks):
        return LanguageModel(landmarks, np.zeros((0, 0), np.float32), (), frozenset())

    def kernel_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches, "text", SLICE_BYTES):
            texts = part.column(0).to_pylist()
            rows = pa.array(list(_kernel(texts, landmarks)), pa.list_(pa.float32()))
            scripts = pa.array([sorted(set(_scripts(t))) for t in texts], pa.list_(pa.string()))
            yield pa.record_batch([rows, part.column(1), scripts], ["row", "lang", "scripts"])

    rows = sample.select("text", "lang").mapInArrow(kernel_rows, "row array<float>, lang string, scripts array<string>").toArrow()
    langs = np.array(rows.column("lang").to_pylist())
    kernel = rows.column("row").combine_chunks().flatten().to_numpy().reshape(len(langs), -1).astype(float)
    languages = tuple(sorted(set(langs.tolist())))
    # A script that fewer than a twentieth of a language's texts have is taken for quotations.
    texts = Counter(langs.tolist())
    used = Counter((lang, s) for lang, own in zip(langs.tolist(), rows.column("scripts").to_pylist()) for s in own)
    scripts = frozenset(s for (lang, s), count in used.items() if 20 * count >= texts[lang])
    targets = (langs[:, None] == np.array(languages)[None, :]).astype(float)
    among = (landmarks @ landmarks.T).astype(float)
    system = kernel.T @ kernel + ridge * len(langs) * among + 1e-8 * np.eye(len(landmarks))
    return LanguageModel(landmarks, np.linalg.solve(system, kernel.T @ targets).astype(np.float32), languages, scripts)
