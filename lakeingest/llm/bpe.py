"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

An encoder need not see a whole word to know its first tokens.  A change at the
end of the input reaches a token further left only through a chain of merges of
ever later rank, and the merge list bounds how long such a chain can be.  So
tokens that end further back than this lookahead are final: they are emitted,
and only the rest stays in memory.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.llm.arrow_text import bounded_slices

SLICE_BYTES = 1 << 20
MEMO_WORDS = 300_000
MEMO_PIECES = 500_000
LONGEST_KEPT = 200
LONG_SYMBOLS = 100
PUSHED_CHARACTERS = 1 << 12
_NEVER = 1 << 60
# Python takes these for white space, Unicode and the tokenizer file's pattern do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_NOT_WHITE = regex.compile(r"\P{White_Space}+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(byte if byte in printable else 256 + others.index(byte)) for byte in range(256)]


class Merges:
    """The merge list of a tokenizer file, with the lookahead that makes tokens final."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str) -> None:
        self.vocabulary, self.suffix = vocabulary, suffix
        self.ranks: dict[tuple[int, int], int] = {}
        self.results: list[int] = []
        size = {token: 1 for token in vocabulary}  # in characters, an ending counted with its character
        lefts: dict[str, list[str]] = {}  # the tokens that can begin a token
        reach: dict[str, int] = {}  # how far left a change can act after a merge whose left part is the key
        self.lookahead = 1
        for rank, (left, right) in enumerate(merges):
            whole = left + right
            self.ranks.setdefault((vocabulary[left], vocabulary[right]), rank)
            self.results.append(vocabulary[whole])
            size[whole] = size[left] + size[right]
            lefts.setdefault(whole, []).append(left)
            seen, open_ends = set(), [right]
            while open_ends:
                token = open_ends.pop()
                if token not in seen:
                    seen.add(token)
                    open_ends += lefts.get(token, [])
            chain_length = size[left] + max((reach.get(token, 0) for token in seen), default=0)
            reach[left] = max(reach.get(left, 0), chain_length)
            self.lookahead = max(self.lookahead, chain_length)
        self.sizes = {vocabulary[token]: count for token, count in size.items()}

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge neighbours in order of rank, the leftmost first, until none is left to merge."""
        if len(symbols) > LONG_SYMBOLS:
            return self._apply_to_many(symbols)
        ranks, results = self.ranks, self.results
        pairs = list(map(ranks.get, zip(symbols, symbols[1:]), repeat(_NEVER)))
        while pairs:
            rank = min(pairs)
            if rank == _NEVER:
                break
            i = pairs.index(rank)
            symbols[i : i + 2] = [results[rank]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get((symbols[i], symbols[i + 1]), _NEVER)
            if i:
                pairs[i - 1] = ranks.get((symbols[i - 1], symbols[i]), _NEVER)
        return symbols

    def _apply_to_many(self, symbols: list[int]) -> list[int]:
        """``apply`` with a heap of the possible merges, whose cost hardly depends on the number of symbols."""
        ranks, count = self.ranks, len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        waiting = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            right = after[i]
            # A merge is out of date if one of its symbols has been merged since.
            if symbols[i] < 0 or right >= count or ranks.get((symbols[i], symbols[right])) != rank:
                continue
            symbols[i], symbols[right] = self.results[rank], -1
            after[i] = following = after[right]
            if following < count:
                before[following] = i
                if (found := ranks.get((symbols[i], symbols[following]))) is not None:
                    heappush(waiting, (found, i))
            if before[i] >= 0 and (found := ranks.get((symbols[before[i]], symbols[i]))) is not None:
                heappush(waiting, (found, before[i]))
        return [symbol for symbol in symbols if symbol >= 0]


class WordEncoder:
    """Encodes one word that arrives in pieces; holds no more than a few times the lookahead."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.held = ""

    def push(self, characters: str) -> Iterator[int]:
        """Take byte characters of the word and yield the tokens that became final."""
        self.held += characters
        block = 4 * self.merges.lookahead
        while len(self.held) > block:
            final = block - self.merges.lookahead
            taken = 0
            for token in self.merges.apply([self.merges.vocabulary[c] for c in self.held[:block]]):
                if taken + self.merges.sizes[token] > final:
                    break
                taken += self.merges.sizes[token]
                yield token
            self.held = self.held[taken:]

    def finish(self) -> list[int]:
        """End the word and return its last tokens."""
        held, self.held = self.held, ""
        symbols = [self.merges.vocabulary[c] for c in held[:-1]]
        return self.merges.apply(symbols + [self.merges.vocabulary[held[-1] + self.merges.suffix]]) if held else []


class Memo(dict):
    """Results of a function on strings, forgotten when there are more than ``most``.  Long strings are never kept."""

    def __init__(self, find: Callable[[str], bytes], most: int) -> None:
        super().__init__()
        self.find, self.most = find, most

    def __missing__(self, key: str) -> bytes:
        found = self.find(key)
        if len(key) > LONGEST_KEPT:
            return found
        if len(self) >= self.most:
            self.clear()
        self[key] = found
        return found


class WordTokenizer:
    """Texts to token ids by a tokenizer file with word-end merges.

    Text is brought into composed form and lower case and cut at white space,
    then by the file's own pattern.  A word seen before is not merged again.
    """

    def __init__(self, file: dict) -> None:
        model = file["model"]
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self.merges = Merges(model["vocab"], merges, model["end_of_word_suffix"] or "")
        split = next(step for step in file["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.characters = dict(enumerate(byte_characters()))
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces, self.words = Memo(self._piece, MEMO_PIECES), Memo(self._word, MEMO_WORDS)

    def _piece(self, piece: str) -> bytes:
        encoder, tokens = WordEncoder(self.merges), array("i")
        for start in range(0, len(piece), PUSHED_CHARACTERS):
            part = piece[start : start + PUSHED_CHARACTERS]
            tokens.extend(encoder.push(part.encode().decode("latin-1").translate(self.characters)))
        tokens.extend(encoder.finish())
        return tokens.tobytes()

    def _word(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(word)))

    def _plain(self, text: str) -> bytes:
        # Lower-casing character by character has no special form for a final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = _NOT_WHITE.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """All token ids of a text; the file's special tokens written in it keep their ids."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return np.frombuffer(self._plain(text), np.intc)
        parts = [
            array("i", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
            for part in self.special_pattern.split(text)
        ]
        return np.frombuffer(b"".join(parts), np.intc)


class Decoder:
    """Token ids to text, a few at a time.

    The only state is the start of a character whose last bytes are still to
    come.  Files with a byte-level decoder join the tokens' bytes; files
    without a decoder write the tokens as they are, one space apart.
    """

    def __init__(self, file: dict) -> None:
        tokens = file["model"]["vocab"] | {token["content"]: token["id"] for token in file["added_tokens"]}
        joined = file["decoder"] is not None
        if joined and file["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"no decoder of type {file['decoder']['type']}")
        bytes_of = {character: byte for byte, character in enumerate(byte_characters())}
        special = {token["content"] for token in file["added_tokens"]}
        self.bytes = {
            number: bytes(bytes_of[c] for c in token) if joined and token not in special else token.encode()
            for token, number in tokens.items()
        }
        self.between = b"" if joined else b" "
        self.reset()

    def reset(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def push(self, ids: Iterable[int]) -> str:
        """The text that these tokens complete."""
        data = self.between.join(map(self.bytes.__getitem__, ids))
        if data and self.begun:
            data = self.between + data
        self.begun |= bool(data)
        return self.state.decode(data)

    def finish(self) -> str:
        """What is left of an unfinished character; the decoder is then ready for the next text."""
        rest = self.state.decode(b"", True)
        self.reset()
        return rest


def load_tokenizer(path: str) -> dict:
    """Read a tokenizer's JSON file on the driver; operators send its content to the executors."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def encode_and_decode(docs: DataFrame, tokenizer: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the result again.

    Returns one row per row of ``docs``: (id, ids array<int>, decoded string).
    Null texts count as empty and have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = WordTokenizer(shared.value), Decoder(shared.value)
        for part in bounded_slices(batches, "text", SLICE_BYTES):
            ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
            texts = [decoder.push(row.tolist()) + decoder.finish() for row in ids]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            tokens = np.concatenate([np.zeros(0, np.int32), *ids])
            yield pa.record_batch(
                [part.column(0), pa.ListArray.from_arrays(ends, pa.array(tokens)), pa.array(texts, pa.string())],
                ["id", "ids", "decoded"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(convert, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
