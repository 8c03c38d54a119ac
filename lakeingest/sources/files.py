"""Delimited files read straight from storage with Spark's CSV source.

Every column is read as text (no schema inference); typing happens later with
``lakeingest.functions.casts``.  Files landed as lines of bytes go through
``lakeingest.sources.landing`` instead, which also detects each file's charset
and reads each file under its own header.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.functions.bytes import CP1252_SOURCE, CP1252_TARGET

REJECTED = "_rejected_record"
# So many files are opened at a time to read their headers.
FILES_AT_ONCE = 16


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """Read delimited text files under ``path`` (recursively) as string columns.

    ``encoding='windows-1252'`` reads the bytes as ISO-8859-1 and maps
    0x80-0x9F through the code page, since the CSV source does not accept it.
    The source file of every row is kept in ``source_file``.  Files whose
    headers differ are read apart and joined by column name, NULL where a file
    lacks the column.
    """
    cp1252 = encoding.lower() in ("windows-1252", "cp1252")
    find = {"recursiveFileLookup": True} | ({"pathGlobFilter": glob} if glob else {})
    reader = spark.read.options(header=header, sep=sep, encoding="ISO-8859-1" if cp1252 else encoding, **find)
    folders = _files_by_header(spark, path, find) if header else [path]
    parts = [reader.csv(files) for files in folders or [path]]
    named = []
    for df in parts:
        texts = [F.col(f"`{c}`") for c in df.columns]
        if cp1252:
            texts = [F.translate(c, CP1252_SOURCE, CP1252_TARGET) for c in texts]
        names = [c.encode("latin-1").decode("cp1252", "replace") if cp1252 else c for c in df.columns]
        named.append(df.select(*[t.alias(n) for t, n in zip(texts, names)], F.col("_metadata.file_name").alias("source_file")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def read_records(spark: SparkSession, path: str, glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Comma-separated UTF-8 files whose quoted fields may run over several lines: (records, rejected records).

    All columns are text under their file's header, values exactly as written:
    line breaks and white space stay, a doubled quote stands for one, an empty
    field is NULL and an empty quoted field is empty text.  ``source_file`` names
    the file.  Records with more or fewer fields than the header are rejected:
    (source_file, first_field, record).  A file is read by one task, since a line
    break may stand inside a field.  Spark wants both results to be stored or
    shown with their columns, not only counted.
    """
    find = {"recursiveFileLookup": True} | ({"pathGlobFilter": glob} if glob else {})
    # No text equals the mark for NULL, so that empty text is told from it.
    layout = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n", "nullValue": uuid.uuid4().hex, "columnPruning": False}
    good, bad = [], []
    for files in _files_by_header(spark, path, find):
        names = [f"`{c}`" for c in spark.read.options(**layout).csv(files[0]).columns]
        schema = ", ".join(f"{name} string" for name in (*names, REJECTED))
        rows = spark.read.schema(schema).options(**layout, columnNameOfCorruptRecord=REJECTED).csv(files)
        file = F.col("_metadata.file_name").alias("source_file")
        good.append(rows.where(F.col(REJECTED).isNull()).select(*names, file))
        bad.append(rows.where(F.col(REJECTED).isNotNull()).select(file, F.col(names[0]).alias("first_field"), F.col(REJECTED).alias("record")))
    if not good:
        raise FileNotFoundError(f"no lines in the files under {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), good), reduce(DataFrame.unionByName, bad)


def _files_by_header(spark: SparkSession, path: str, find: dict) -> list[list[str]]:
    """The files under ``path``, grouped by first line; files without a line are left out.

    The driver, which lists the files, reads the beginning of each, however long they are.
    """
    files = sorted(unquote(file) for file in spark.read.options(**find).text(path).inputFiles())
    groups = defaultdict(list)
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for file, line in zip(files, pool.map(lambda file: _first_line(spark, file), files)):
            if line is not None:
                groups[line].append(file)
    return list(groups.values())


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The bytes of a file's first line, each as one character, without a byte-order mark; None if it has no line."""
    java, hadoop, conf = spark._jvm.java.io, spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(file)
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    try:
        text = java.BufferedReader(java.InputStreamReader(codec.createInputStream(stream) if codec else stream, "ISO-8859-1"))
        text.mark(3)
        if [text.read() for _ in range(3)] != [0xEF, 0xBB, 0xBF]:
            text.reset()
        return text.readLine()
    finally:
        stream.close()
