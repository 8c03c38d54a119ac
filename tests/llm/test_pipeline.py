from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_end_in_full_sequences(spark, data_root):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source).checkpoint()
        assert docs.columns == columns, name
        assert 0.5 * left < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert packed.select("doc_id").distinct().count() == left


def test_one_word_documents_are_in_a_known_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "lang", "text")
    words = docs.select((-F.col("doc_id") - 1).alias("doc_id"), "lang", F.regexp_extract("text", r"\b\p{L}{1,6}\b", 0).alias("text"))
    words = words.where("text != ''")
    # Made up for the test: a word and a long text in another script, and a text without letters.
    others = spark.createDataFrame([(10**9, None, "слово"), (10**9 + 1, None, "много разных слов " * 300), (10**9 + 2, None, "12 %")], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(words).unionByName(others), "")
    assert kept.where("doc_id < 0").count() == words.count() > 100
    assert kept.where("doc_id >= 1000000000").count() == 0


def test_one_of_each_group_stays_with_missing_and_repeated_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    ids = [(None, "a"), (None, "b"), (2, "b"), (3, "b"), (None, "c"), (None, "c"), (5, "d"), (5, "d"), (5, "e")]
    docs = spark.createDataFrame([(i, texts[name], name) for i, name in ids], "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["row"], r["doc_id"]) for r in kept.collect()) == [("a", None), ("b", 2), ("c", None), ("d", 5), ("e", 5)]


def test_repeated_passages_leave_all_other_columns(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, "x", 7, [1, 2]), (2, f"{passage} end", "y", 8, None), (3, passage, "z", 9, [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed string, n_words int, tags array<int>")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert sorted(map(tuple, kept.collect())) == [rows[0], (2, "end", "y", 8, None)]
