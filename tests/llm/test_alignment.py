"""Linked tokens against walking along both token lists, on texts invented for the test."""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeingest.llm import alignment, bpe, queries


def plain_alignment(rows, bytes_file, pieces_file):
    byte_level, pieces = Tokenizer.from_file(bytes_file), sentencepiece.SentencePieceProcessor(model_file=pieces_file)
    byte_level.encode_special_tokens = True
    bytes_of = {character: byte for byte, character in enumerate(bpe.byte_characters())}
    counts, walked = Counter(), []
    for doc_id, text in rows:
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(bytes_of[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            walked.append((doc_id, 0, 0, [], []))
            continue
        i = j = 0
        ahead, links, groups, own = 0, [], [], ([], [])
        new_a = new_b = True
        while i < len(a):
            links.append((a[i], b[j]))
            own[0].extend([a[i]] * new_a)
            own[1].extend([b[j]] * new_b)
            left_a, left_b = len(a_bytes[i]) - max(ahead, 0), len(b_bytes[j]) - max(-ahead, 0)
            new_a, new_b = left_a <= left_b, left_b <= left_a
            ahead = max(ahead, 0) + left_b if left_b < left_a else -(max(-ahead, 0) + left_a) if left_a < left_b else 0
            i, j = i + new_a, j + new_b
            if new_a and new_b:
                groups.append("|".join(",".join(map(str, ids)) for ids in own))
                own = ([], [])
        counts.update(links)
        walked.append((doc_id, len(a), len(b), groups, links))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    return [
        (
            *(doc_id, n_a, n_b, len(groups), len(links), sum(counts[link] == highest[link[1]] for link in links)),
            *(sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""),
        )
        for doc_id, n_a, n_b, groups, links in walked
    ]


@pytest.mark.parametrize("frequent, block", [(1 << 20, 1 << 20), (40, 50), (0, 1 << 20)])
def test_links_equal_those_of_a_walk(spark, monkeypatch, frequent, block):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", block)
    draw = random.Random(2)
    words = ["the", "Tokenizer", "naïve", " ", "\n", "漢字", "😀", "don't", "x1", "<s>", "<|endoftext|>", "  ", "…", "\x1c", " "]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " "), (63, "a ▁ b"), (64, "same text"), (64, "same text"), (None, "same text"), (65, "z" * 20_000), (66, " " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash")).repartition(3)
    bytes_file, pieces_file = map(queries.tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    with open(pieces_file, "rb") as file:
        model = file.read()
    found = alignment.align_tokenizers(docs, bpe.load_tokenizer(bytes_file), model)
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_alignment(rows, bytes_file, pieces_file), key=str)
    assert alignment.align_tokenizers(docs.where("false"), bpe.load_tokenizer(bytes_file), model).count() == 0
