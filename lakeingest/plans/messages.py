"""Batch views of the complaints topic: decoding, quarantine, key inventory, distinct counts and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.functions.messages import (
    MESSAGE_FIELDS,
    amount_as_double,
    id_as_bigint,
    is_ascii_digits,
    message_text,
    registered_at,
    with_decoded_fields,
)
from lakeingest.operators.dedupe import pick_per_key
from lakeingest.session import read_table, run_dir

RECORD_COLUMNS = ("partition", "offset", "timestamp")


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per record: its position and time plus each ``k=v`` field as text (NULL when absent or empty)."""
    return with_decoded_fields(messages, MESSAGE_FIELDS, keep=RECORD_COLUMNS)


def classify_defects(messages: DataFrame) -> DataFrame:
    """Every record with ``reason``: the first defect that applies, or NULL for a clean record."""
    decoded = with_decoded_fields(messages, ("id", "cnpj_if"), keep=(*RECORD_COLUMNS, "value"))
    value = F.col("value")
    reason = (
        F.when(value.isNull(), "null_value")
        .when(F.length(value) == 0, "empty_value")
        .when(message_text(value).isNull(), "invalid_utf8")
        .when(F.col("id").isNull(), "missing_id")
        .when(id_as_bigint(F.col("id")).isNull(), "bad_id")
        .when(F.col("cnpj_if").isNull(), "missing_cnpj")
    )
    return decoded.withColumn("reason", reason).drop("value")


def split_quarantine(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, defective records with their reason) from one classification pass."""
    classified = classify_defects(messages)
    return classified.where(F.col("reason").isNull()).drop("reason"), classified.where(F.col("reason").isNotNull())


def key_inventory(messages: DataFrame) -> DataFrame:
    """Each field name found in the messages, how many records carry it, and its earliest position.

    Per record the keys are made distinct first, so the aggregate counts
    records; the aggregation is partial per task, so a common key costs nothing extra.
    """
    text = message_text(F.col("value"))
    keys = F.transform(
        F.split(text, ",", -1), lambda p: F.when(F.instr(p, "=") > 0, F.substring_index(p, "=", 1))
    )
    per_record = messages.select(keys.alias("keys")).where(F.col("keys").isNotNull())
    exploded = per_record.select(
        F.explode(F.array_distinct(F.array_compact("keys"))).alias("key_name"), "keys"
    ).select("key_name", F.array_position("keys", F.col("key_name")).cast("int").alias("position"))
    return exploded.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("position").alias("min_position")
    )


def approx_distinct_complaints(messages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct complaint ids per institution tax id, redeliveries counted once (HyperLogLog sketches).

    A sketch is as small as the ids it has seen, up to a size that ``relative_error``
    (the standard error) sets, and a task holds few sketches at a time.  So
    memory does not grow with the number of institutions.
    """
    log_size = max(4, min(21, math.ceil(2 * math.log2(1.04 / relative_error))))
    decoded = with_decoded_fields(messages, ("id", "cnpj_if"))
    sketches = decoded.where(F.col("cnpj_if").isNotNull()).groupBy("cnpj_if").agg(F.hll_sketch_agg("id", log_size).alias("ids"))
    return sketches.select("cnpj_if", F.coalesce(F.hll_sketch_estimate("ids"), F.lit(0)).cast("bigint").alias("approx_complaints"))


def amount_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, approximate median and 90th percentile of disputed amounts per category.

    Each (categoria, id) counts once, through its record with the smallest
    partition then offset.  ``percentile_approx`` returns an observed amount
    whose rank is within ``n / accuracy`` of the exact one.
    """
    decoded = with_decoded_fields(messages, ("id", "value", "categoria"), keep=("partition", "offset"))
    amounts = decoded.where(is_ascii_digits(F.col("id")) & F.col("categoria").isNotNull()).select(
        "categoria", "id", "partition", "offset", amount_as_double(F.col("value")).alias("amount")
    ).where(F.col("amount").isNotNull())
    first = pick_per_key(amounts, ["categoria", "id"], [F.col("partition"), F.col("offset")])
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return first.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "categoria", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def _topic_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "complaint_messages")


def complaint_messages_decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode every record; a map-only job over the splits of the source."""
    return decode_messages(_topic_table(spark, source_dir))


def quarantine_bad_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the records sorted by defect in one pass and return the defective ones.

    Clean records stay beside the quarantine, in the folder without a reason, for the next job.
    """
    classified = classify_defects(_topic_table(spark, source_dir))
    path = f"{run_dir(spark, 'quarantine_bad_messages')}/complaint_messages"
    classified.write.partitionBy("reason").parquet(path)
    stored = spark.read.schema(classified.schema).parquet(path)
    return stored.where(F.col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason")


def message_key_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_inventory(_topic_table(spark, source_dir))


def approx_distinct_complaints_per_institution(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_complaints(_topic_table(spark, source_dir))


def complaint_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_quantiles(_topic_table(spark, source_dir))


# DuckDB: the message as text, NULL when NULL, empty or not valid UTF-8.
MESSAGE_TEXT_SQL = "CASE WHEN octet_length(value) > 0 THEN try(decode(value)) END"


def _field_sql(key: str, text: str = "txt") -> str:
    return f"nullif(regexp_extract({text}, '(?:^|,){key}=([^,]*)', 1), '')"


_DECODED_FIELDS_SQL = ", ".join(f"{_field_sql(k)} AS {k}" for k in MESSAGE_FIELDS)

COMPLAINT_MESSAGES_DECODED_SQL = f"""
SELECT "partition", "offset", "timestamp", {_DECODED_FIELDS_SQL}
FROM (SELECT *, {MESSAGE_TEXT_SQL} AS txt FROM complaint_messages)
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT "partition", "offset", "timestamp", reason FROM (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN octet_length(value) = 0 THEN 'empty_value'
         WHEN txt IS NULL THEN 'invalid_utf8'
         WHEN id IS NULL THEN 'missing_id'
         WHEN NOT regexp_full_match(id, '[0-9]+') OR try_cast(id AS BIGINT) IS NULL THEN 'bad_id'
         WHEN cnpj_if IS NULL THEN 'missing_cnpj' END AS reason
  FROM (SELECT *, {_field_sql('id')} AS id, {_field_sql('cnpj_if')} AS cnpj_if
        FROM (SELECT *, {MESSAGE_TEXT_SQL} AS txt FROM complaint_messages))
) WHERE reason IS NOT NULL
"""

MESSAGE_KEY_INVENTORY_SQL = f"""
WITH pieces AS (
  SELECT rid, pos, split_part(piece, '=', 1) AS key_name
  FROM (SELECT row_number() OVER () AS rid, {MESSAGE_TEXT_SQL} AS txt FROM complaint_messages) m,
       unnest(string_split(m.txt, ',')) WITH ORDINALITY AS p(piece, pos)
  WHERE m.txt IS NOT NULL AND strpos(piece, '=') > 0
)
SELECT key_name, count(DISTINCT rid) AS n_records, CAST(min(pos) AS INTEGER) AS min_position
FROM pieces GROUP BY key_name
"""


def delivery_latency(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per institution and registration month: how long complaints took to reach the topic.

    Months are those of the registration text, which is UTC.  Each complaint
    id (as an integer) counts once, through its first delivery
    (smallest timestamp, then partition, then offset), and only when that
    delivery carries a tax id and a valid registration time.  Latency is the
    delivery timestamp minus the registration time, in seconds.  The median
    and 90th percentile come from quantile sketches merged per task, so an
    institution holding much of the topic needs no single-task sort.
    """
    decoded = with_decoded_fields(
        messages, ("id", "cnpj_if", "registrada_em"), keep=("partition", "offset", "timestamp")
    )
    records = decoded.select(
        id_as_bigint(F.col("id")).alias("id"), "timestamp", "partition", "offset", "cnpj_if", "registrada_em",
        registered_at(F.col("registrada_em")).alias("registered"),
    ).where(F.col("id").isNotNull())
    first = pick_per_key(records, ["id"], [F.col("timestamp"), F.col("partition"), F.col("offset")])
    usable = first.where(F.col("cnpj_if").isNotNull() & F.col("registered").isNotNull())
    latency = (F.unix_micros("timestamp") - F.unix_micros("registered")) / 1e6
    timed = usable.select(
        "cnpj_if", F.substring("registrada_em", 1, 7).alias("month"), latency.alias("latency_s")
    )
    q = F.percentile_approx("latency_s", [0.5, 0.9], accuracy)
    return timed.groupBy("cnpj_if", "month").agg(
        F.count(F.lit(1)).alias("n_complaints"), q.alias("q"), F.max("latency_s").alias("max_latency_s")
    ).select("cnpj_if", "month", "n_complaints", F.col("q")[0].alias("p50_latency_s"),
             F.col("q")[1].alias("p90_latency_s"), "max_latency_s")


def delivery_latency_by_institution(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_latency(_topic_table(spark, source_dir))


DELIVERY_LATENCY_EXACT_SQL = f"""
WITH d AS (
  SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN try_cast(id AS BIGINT) END AS nid, *
  FROM ({COMPLAINT_MESSAGES_DECODED_SQL})
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nid ORDER BY "timestamp", "partition", "offset") AS rn
    FROM d WHERE nid IS NOT NULL
  ) WHERE rn = 1
)
SELECT cnpj_if, substr(registrada_em, 1, 7) AS month,
       (epoch_us("timestamp") - epoch_us(timezone('UTC', try_strptime(registrada_em, '%Y-%m-%d %H:%M:%S')))) / 1e6
         AS latency_s
FROM firsts
WHERE cnpj_if IS NOT NULL
  AND regexp_full_match(registrada_em, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(registrada_em, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def channel_mix(messages: DataFrame) -> DataFrame:
    """Per institution and registration quarter, how complaints split across intake channels.

    Each complaint id (as an integer) counts once, through its first delivery
    (smallest timestamp, partition, offset), which fixes its channel (NULL
    when the message names none), institution and registration time; records
    without a tax id or a valid registration time are left out.  ``share`` is
    the channel's fraction of the quarter's complaints for that institution.
    """
    decoded = with_decoded_fields(messages, ("id", "cnpj_if", "canal", "registrada_em"),
                                  keep=("partition", "offset", "timestamp"))
    records = decoded.select(
        id_as_bigint(F.col("id")).alias("id"), "timestamp", "partition", "offset", "cnpj_if", "canal",
        "registrada_em",
    ).where(F.col("id").isNotNull())
    first = pick_per_key(records, ["id"], [F.col("timestamp"), F.col("partition"), F.col("offset")])
    usable = first.where(F.col("cnpj_if").isNotNull() & registered_at(F.col("registrada_em")).isNotNull())
    month = F.substring("registrada_em", 6, 2).cast("int")
    periods = usable.select(
        "cnpj_if", F.substring("registrada_em", 1, 4).cast("int").alias("ano"),
        F.concat(((month - 1) / 3 + 1).cast("int").cast("string"), F.lit("º")).alias("trimestre"), "canal",
    )
    counts = periods.groupBy("cnpj_if", "ano", "trimestre", "canal").agg(F.count(F.lit(1)).alias("n_complaints"))
    totals = counts.groupBy("cnpj_if", "ano", "trimestre").agg(F.sum("n_complaints").alias("_total"))
    return counts.join(totals, ["cnpj_if", "ano", "trimestre"]).select(
        "cnpj_if", "ano", "trimestre", "canal", "n_complaints",
        (F.col("n_complaints") / F.col("_total")).alias("share"),
    )


def complaint_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return channel_mix(_topic_table(spark, source_dir))


COMPLAINT_CHANNEL_MIX_SQL = f"""
WITH d AS (
  SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN try_cast(id AS BIGINT) END AS nid, *
  FROM ({COMPLAINT_MESSAGES_DECODED_SQL})
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nid ORDER BY "timestamp", "partition", "offset") AS rn
    FROM d WHERE nid IS NOT NULL
  ) WHERE rn = 1
), periods AS (
  SELECT cnpj_if, CAST(substr(registrada_em, 1, 4) AS INTEGER) AS ano,
         CAST((CAST(substr(registrada_em, 6, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) || 'º' AS trimestre, canal
  FROM firsts
  WHERE cnpj_if IS NOT NULL
    AND regexp_full_match(registrada_em, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(registrada_em, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), counts AS (
  SELECT cnpj_if, ano, trimestre, canal, count(*) AS n_complaints FROM periods GROUP BY ALL
)
SELECT cnpj_if, ano, trimestre, canal, n_complaints,
       n_complaints / sum(n_complaints) OVER (PARTITION BY cnpj_if, ano, trimestre) AS share
FROM counts
"""
