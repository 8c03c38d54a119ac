"""Name keys, LCS scoring and matching against an all-pairs brute force on small inputs."""

import random
import re

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeingest.functions.lcs import char_masks, lcs_length, similarity_score
from lakeingest.functions.text import name_key


def py_key(name: str) -> str:
    up = "".join(ch.upper() if len(ch.upper()) == 1 else ch for ch in name)
    k = re.sub("[^A-Z0-9 ]", "", up)
    for word in ("BANCO", "BANK", "BRASIL"):
        k = k.replace(word, "")
    return " ".join(w for w in k.split(" ") if w and w != "SA")


def py_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def py_score(a: str, b: str) -> int:
    n = len(a) + len(b)
    return (400 * py_lcs(a, b) + n) // (2 * n)


def _scores(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", name_key(F.col("a")).alias("ka"), name_key(F.col("b")).alias("kb")
    )
    df = df.where((F.col("ka") != "") & (F.col("kb") != ""))
    df = df.select("a", "b", "ka", "kb", F.length("ka").alias("la"), F.length("kb").alias("lb"),
                   F.split("ka", "").alias("ca"), F.split("kb", "").alias("cb"))
    df = df.withColumn("ma", char_masks("ca", "la")).withColumn("mb", char_masks("cb", "lb"))
    lcs = F.when(F.col("la") <= F.col("lb"), lcs_length("ma", "la", "cb")).otherwise(lcs_length("mb", "lb", "ca"))
    return {(r.a, r.b): r.score for r in df.select("a", "b", similarity_score(lcs, F.col("la"), F.col("lb")).alias("score")).collect()}


def test_documented_scores(spark):
    cases = {("Torquin Bank", "BANCO TORQUINE"): 93, ("Lumara", "SALUMAR"): 77, ("V.E. Vento", "VENTOSUL"): 63,
             ("Citi", "CITIBANK"): 100, ("Caixa Econômica Federal", "CAIXA ECONOMICA FEDERAL"): 98,
             ("JPMorgan Chase & Co", "JP MORGAN CHASE"): 88, ("J.P. Morgan", "JP MORGAN CHASE"): 75,
             ("Apex Group", "APE POUPEX"): 70, ("Banco Alfa", "SAFRA"): 67}
    assert _scores(spark, list(cases)) == cases
    assert py_key("Ortéz Crédito S.A.") == "ORTZ CRDITO"


def test_lcs_on_long_and_random_strings(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(300):
        la, lb = rng.randint(1, 160), rng.randint(1, 160)
        pairs.append(("".join(rng.choice("ABC D1") for _ in range(la)), "".join(rng.choice("ABC D1") for _ in range(lb))))
    got = _scores(spark, pairs)
    for a, b in pairs:
        ka, kb = py_key(a), py_key(b)
        if ka and kb:
            assert got[(a, b)] == py_score(ka, kb), (a, b)


def _brute_force_best(source: str, spark) -> pd.DataFrame:
    from lakeingest.plans.registry import build_trusted_banks

    reviews = pd.read_parquet(f"{source}/employer_reviews.parquet")
    banks = build_trusted_banks(spark.read.parquet(f"{source}/bank_registry.parquet")).toPandas()
    registry = [(n, c, py_key(n)) for n, c in zip(banks.nome_sem_prudencial, banks.cnpj) if n is not None]
    rows = []
    for name in sorted(set(reviews.employer_name.dropna())):
        a = py_key(name)
        if not a:
            continue
        scored = [(-py_score(a, k), n, c) for n, c, k in registry if k]
        best = min(scored)
        if -best[0] >= 65:
            rows.append((name, best[2], best[1], -best[0]))
    return pd.DataFrame(rows, columns=["employer_name", "cnpj", "registry_name", "score"])


def _alike(rng: random.Random, n: int, longest: int) -> list[str]:
    """Made-up keys that share most of their letters."""
    return sorted({"CREDITO DO " [: rng.randint(0, 11)] + "".join(rng.choices("ACDEOR 1é", k=rng.randint(1, longest))) for _ in range(n)})
