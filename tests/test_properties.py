"""Seeded random cases: Spark expressions against plain-Python statements of the same rules."""

import csv
import io
import random
import re
import unicodedata

from pyspark.sql import functions as F
from lakeingest.functions.messages import decoded_fields
from lakeingest.functions.text import column_identifier, name_key, repair_mojibake

RNG_SEED = 20240101


def _rows(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def _py_decode(text, key):
    for piece in text.split(","):
        if "=" in piece:
            k, v = piece.split("=", 1)
            if k == key:
                return v or None
    return None


def test_key_value_decoding(spark):
    rng = random.Random(RNG_SEED + 1)
    keys = ["id", "name", "value", "id ", "ID", "", "x"]
    texts = []
    for _ in range(400):
        pieces = []
        for _ in range(rng.randint(0, 6)):
            value = "".join(rng.choice("a1=ç ") for _ in range(rng.randint(0, 4)))
            pieces.append(rng.choice([f"{rng.choice(keys)}={value}", value]))
        texts.append(",".join(pieces))
    df = spark.createDataFrame([(t.encode("utf-8"),) for t in texts], "value binary")
    got = [tuple(r) for r in df.select(*decoded_fields(F.col("value"), ("id", "name", "value"))).collect()]
    expected = [tuple(None if t == "" else _py_decode(t, k) for k in ("id", "name", "value")) for t in texts]
    assert got == expected


def _py_repair(s):
    if s is None or not any(ord(c) > 0x7F for c in s) or any(ord(c) > 0xFF for c in s):
        return s
    try:
        return s.encode("latin-1").decode("utf-8")
    except UnicodeDecodeError:
        return s


def test_mojibake_repair(spark):
    rng = random.Random(RNG_SEED + 2)
    alphabet = "aZ ÇçãÃéÉõ€–\u0089©"
    originals = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(300)]
    # Made-up damaged names: UTF-8 bytes read back as ISO-8859-1.
    damaged = [o.encode("utf-8").decode("latin-1") for o in originals]
    values = originals + damaged + [None]
    got = [r.r for r in _rows(spark, values).select(repair_mojibake(F.col("v")).alias("r")).collect()]
    assert got == [_py_repair(v) for v in values]
    # Every damaged name comes back exactly.
    assert got[len(originals):len(originals) + len(damaged)] == originals


def _py_key(name):
    up = "".join(ch.upper() if len(ch.upper()) == 1 else ch for ch in name)
    k = re.sub("[^A-Z0-9 ]", "", up)
    for word in ("BANCO", "BANK", "BRASIL"):
        k = k.replace(word, "")
    return " ".join(w for w in k.split(" ") if w and w != "SA")


def test_name_keys(spark):
    rng = random.Random(RNG_SEED + 3)
    parts = ["Banco", "BANCO", "bank", "Brasil", "S.A.", "SA", "sa", "Sá", "Crédito", "ß", "ı", "  ", "-", "7", "Bancorp"]
    names = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 5))) for _ in range(400)]
    got = [r.k for r in _rows(spark, names).select(name_key(F.col("v")).alias("k")).collect()]
    assert got == [_py_key(n) for n in names]


def _py_identifier(header):
    k = header.replace("(%)", "_pct")
    k = "".join(c for c in unicodedata.normalize("NFD", k) if not unicodedata.combining(c)).lower()
    return re.sub("[^a-z0-9]+", "_", k).strip("_")


def test_header_identifiers(spark):
    rng = random.Random(RNG_SEED + 4)
    # Made-up header words, including decomposable and exotic characters.
    parts = ["Índice", "Quantidade", "de", "clientes", "–", "CCS", "(%)", "employer-website", "  ", "Ação", "_x_",
             "ǿ", "한국", "\u212a", "İ", "e\u0301", "ﬁ", "①", "Å", "ß", "Ω"]
    headers = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 5))) for _ in range(300)]
    got = [r.k for r in _rows(spark, headers).select(column_identifier(F.col("v")).alias("k")).collect()]
    assert got == [_py_identifier(h) for h in headers]
