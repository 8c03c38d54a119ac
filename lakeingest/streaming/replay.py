"""Reading a topic again from a chosen time on, and renewing what was stored of it since then."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakeingest.plans.messages import COMPLAINT_MESSAGES_DECODED_SQL
from lakeingest.session import lake_dir, read_table
from lakeingest.sources.topic import at_or_after, read_topic_stream, start_positions
from lakeingest.streaming.jobs import start_enrichment
from lakeingest.streaming.sinks import read_appended, run_to_end

PLACE = ("partition", "offset", "timestamp")
REPLAYED_SINCE = datetime(2023, 1, 1, tzinfo=timezone.utc)


def replay_enrichment(spark: SparkSession, topic: str, lookup: Callable[[], DataFrame], store: str, since: datetime) -> None:
    """Enrich the complaints of ``topic`` from ``since`` on once more, beside those in ``store``.

    Every start time has a sink and a checkpoint of its own, so a replay that
    broke off goes on where it stopped, and one that ended finds nothing to do.
    Stored rows are never touched; ``read_renewed`` puts both together.
    """
    own = f"{store}/replays/{int(since.timestamp())}"
    records = read_topic_stream(spark, "complaints", topic, since=since)
    run_to_end(start_enrichment(records, lookup, f"{own}/sink", f"{own}/checkpoint", keep=PLACE))


def read_renewed(spark: SparkSession, topic: str, store: str, since: datetime) -> tuple[DataFrame, DataFrame]:
    """(stored rows from before the replay's positions, replayed rows): together, the renewed store."""
    replayed = read_appended(spark, f"{store}/replays/{int(since.timestamp())}/sink")
    starts = start_positions(spark.read.parquet(topic), since)
    return read_appended(spark, f"{store}/sink").where(~at_or_after(starts)), replayed


def complaint_topic_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the enriched complaints, replay those since the start of 2023, and return what was replayed."""
    topic, store = f"{source_dir.rstrip('/')}/complaint_messages.parquet", lake_dir(spark, "complaint_topic_replay")

    def lookup() -> DataFrame:
        return read_table(spark, source_dir, "complaint_info")

    stream = read_topic_stream(spark, "complaints", topic)
    run_to_end(start_enrichment(stream, lookup, f"{store}/sink", f"{store}/checkpoint", keep=PLACE))
    replay_enrichment(spark, topic, lookup, store, REPLAYED_SINCE)
    return read_renewed(spark, topic, store, REPLAYED_SINCE)[1]


COMPLAINT_TOPIC_REPLAY_SQL = f"""
WITH starts AS (
  SELECT "partition", min("offset") AS start FROM complaint_messages
  WHERE "timestamp" >= TIMESTAMPTZ '{REPLAYED_SINCE}' GROUP BY "partition"
)
SELECT d."partition", d."offset", d."timestamp", d.id, d.name, d.value, i.enriched_value
FROM ({COMPLAINT_MESSAGES_DECODED_SQL}) d
JOIN starts s ON s."partition" = d."partition" AND d."offset" >= s.start
LEFT JOIN complaint_info i ON i.id = (CASE WHEN regexp_full_match(d.id, '[0-9]+') THEN try_cast(d.id AS BIGINT) END)
"""
