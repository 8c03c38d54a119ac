"""The stages that turn raw documents into packed training sequences.

Each stage takes (spark, docs, source_dir) and works on what the stage before
it kept.  Run all of them with ``run``, which stores every stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.llm import bpe, language, packing, quality, simhash, substrings
from lakeingest.llm.queries import END_OF_DOCUMENT, tokenizer_file
from lakeingest.session import read_table, run_dir

# Below this a text counts as poor.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for poor."""
    model = quality.train_quality(docs, read_table(spark, source_dir, "labels"))
    return docs.where(quality.quality_scores(docs, model) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters or in a script that none of the corpus's languages uses, however short or long."""
    model = language.train_language(docs)
    return docs.where(model.classifier()(F.col("text"))["known_script"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    A document without an id stays only if no document of its group has one, and
    then one of them stays.  Of rows that share an id one stays too, unless their
    texts belong to different groups.
    """
    path = run_dir(spark, "numbered_documents")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    numbered = spark.read.parquet(path)  # stored, so that a row keeps its number
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(numbered.select(place.alias("place"), "doc.text"), "place", width=4, radius=4)
    first = groups.where(F.col("place.row") == F.col("component_id.row")).select("place.row")
    return numbered.join(first, "row", "left_semi").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing is left.

    ``n_chars`` is counted anew; all other columns stay as they are.
    """
    # Under names of their own, so that none clashes with the counts of words.
    others = {c: f"other{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    renamed = docs.select("doc_id", "text", *[F.col(c).alias(other) for c, other in others.items()])
    kept = substrings.remove_repeats(renamed, window=50, carry=tuple(others.values()))
    emptied = (F.col("n_removed") > 0) & (F.col("n_removed") == F.col("n_words"))
    whole = kept.where(~emptied).withColumn("n_chars", F.length("text").cast("long"))
    return whole.select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, bpe.load_tokenizer(tokenizer_file("byte_bpe_50k.json")), END_OF_DOCUMENT)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again by the next."""
    docs, root = read_table(spark, source_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
