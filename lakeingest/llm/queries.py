"""The lake's documents, pages and embeddings under the operators of this subpackage.

Every function takes the session and the folder of the source tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.llm import alignment, bpe, embedding_groups, exact_copies, language, packing, quality, sharding, simhash, substrings, topk, warc
from lakeingest.session import read_table, run_dir

GOOD_SCORE = 0.7
END_OF_DOCUMENT = 1


def _remainder(parts: int) -> Column:
    """A fixed share of the documents, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out for judging the scores."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = _remainder(4) == 2
    model = quality.train_quality(docs, read_table(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_scores(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name every document's language; a third of the documents is held out for judging the names."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(3) == 1
    model = language.train_language(docs.where(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), model.classifier()("text").alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that are equal apart from white space, and name the one of each group that stays."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", exact_copies.content_digest("text").alias("text_sha256"))
    return exact_copies.exact_copies(docs, carry=("text_sha256",))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and group those that differ in at most four bits."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"), width=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has; return digests of what is left."""
    docs = read_table(spark, source_dir, "documents")
    kept = substrings.remove_repeats(docs, window=50)
    # Texts without a repeat come back as they were, so their spacing is evened out here.
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2048 tokens; return where each piece went."""
    docs = read_table(spark, source_dir, "documents")
    tokenizer = bpe.load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, tokenizer, END_OF_DOCUMENT)
    return packed.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with the word-end vocabulary and decode it again; return digests of both."""
    docs = read_table(spark, source_dir, "documents")
    coded = bpe.encode_and_decode(docs, bpe.load_tokenizer(tokenizer_file("word_bpe_49k.json")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link the tokens of two vocabularies in every document, and count the links that are typical of the corpus."""
    docs = read_table(spark, source_dir, "documents")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment.align_tokenizers(docs, bpe.load_tokenizer(tokenizer_file("byte_bpe_50k.json")), model)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads as revisits, and read the archives back.

    Digests of responses are taken from the payloads read; a revisit has only
    the digest and length that its headers state.
    """
    warc.register_warc(spark)
    path = run_dir(spark, "web_archive")
    warc.page_records(read_table(spark, source_dir, "pages")).write.format("warc").mode("append").save(path)
    responses = warc.read_records(spark, path, "response").withColumn("digest", F.sha2("payload", 256))
    revisits = warc.read_records(spark, path, "revisit").withColumn("digest", F.substring_index("payload_digest", ":", -1))

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, on whole-number components."""
    valid = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    terms = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = read_table(spark, source_dir, "embeddings").where(valid).select("vec_id", terms.alias("terms"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link embeddings of equal label whose cosine is at least 0.98 and name their groups."""
    return embedding_groups.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"), threshold=0.98)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.shuffle_into_shards(docs, ["doc_id", "text_crc32"], 16)
    return placed.select(
        *docs.columns, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
