"""Complaint rankings: current rows per key, tax-id link to the registry, and reports on them."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeingest.functions.text import repair_mojibake
from lakeingest.operators.dedupe import nulls_last, pick_per_key
from lakeingest.operators.ids import assign_ids
from lakeingest.plans.output import store, store_quarantine
from lakeingest.plans.registry import TRUSTED_BANKS_SQL, build_trusted_banks, repaired_sql
from lakeingest.schemas import RANKING_COLUMNS, RANKING_KEY
from lakeingest.session import lake_dir, read_table, run_dir
from lakeingest.sources.layers import layer_path

RANKING_TABLE_COLUMNS = ("source_file", *(name for name, _ in RANKING_COLUMNS), "loaded_at")
QUANTITY_COLUMNS = tuple(name for name, _ in RANKING_COLUMNS if name.startswith("quantidade_"))


def split_null_keys(rankings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a complete natural key, rows to quarantine because a key part is NULL)."""
    complete = F.lit(True)
    for k in RANKING_KEY:
        complete = complete & F.col(k).isNotNull()
    return rankings.where(complete), rankings.where(~complete)


def current_rankings(rankings: DataFrame) -> DataFrame:
    """One current row per (cnpj_if, ano, trimestre, categoria, tipo).

    The latest ``loaded_at`` wins; ties go to the greater ``source_file``, then
    to greater values of the remaining columns in table order with NULL last.
    The pick is a max over the whole row, so merging the same rows again, in
    any order or in several batches, gives the same result.  Rows with a NULL
    key part are left out (see ``split_null_keys``).
    """
    keyed, _ = split_null_keys(rankings)
    rest = [c for c in RANKING_TABLE_COLUMNS if c not in RANKING_KEY and c not in ("loaded_at", "source_file")]
    order = [F.col("loaded_at"), F.col("source_file")]
    for c in rest:
        order += nulls_last(F.col(c), largest=True)
    return pick_per_key(keyed.select(*RANKING_TABLE_COLUMNS), list(RANKING_KEY), order, largest=True)


def merge_rankings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a publication into the current rows.

    New keys are inserted; a key's row is replaced only by a later one.
    """
    return current_rankings(current.select(*RANKING_TABLE_COLUMNS).unionByName(incoming.select(*RANKING_TABLE_COLUMNS)))


def match_complaints_to_banks(rankings: DataFrame, trusted_banks: DataFrame) -> DataFrame:
    """Inner join of ranking rows to banks on exact tax-id text, adding the bank's ``segmento``."""
    banks = trusted_banks.select(F.col("cnpj").alias("_bank_cnpj"), F.col("segmento").alias("_bank_segmento"))
    joined = rankings.join(banks, rankings["cnpj_if"] == banks["_bank_cnpj"], "inner")
    return joined.select(*[rankings[c] for c in rankings.columns], F.col("_bank_segmento").alias("segmento"))


def find_orphan_complaints(rankings: DataFrame, registry: DataFrame) -> DataFrame:
    """Ranking rows whose tax id is NULL or written on no registry row (exact text)."""
    ids = registry.select(F.col("cnpj").alias("_reg_cnpj"))
    lost = rankings.join(ids, rankings["cnpj_if"] == ids["_reg_cnpj"], "left_anti")
    reason = F.when(F.col("cnpj_if").isNull(), "null_key").otherwise("not_in_registry")
    return lost.select(*rankings.columns, reason.alias("reason"))


def padded_tax_id(c: Column) -> Column:
    """One to seven digits get their leading zeros back (eight digits in all); other text stays as written."""
    return F.when(c.rlike(r"\A[0-9]{1,7}\z"), F.lpad(c, 8, "0")).otherwise(c)


def recover_orphans(rankings: DataFrame, registry: DataFrame) -> DataFrame:
    """Ranking rows the registry join loses, with the tax id and segment they should have had.

    A short tax id is looked up with its leading zeros; a missing one by the
    institution's name, if exactly one trusted bank has that name.  A tax id of
    full length is never replaced by a guess from the name.  Both ways look in
    one table of (kind, key), so the orphans are joined once.
    """
    banks = build_trusted_banks(registry)
    found = F.struct("cnpj", "segmento").alias("found")
    by_id = banks.select(F.lit("id").alias("_kind"), F.col("cnpj").alias("_key"), found)
    by_name = banks.where(F.col("nome_sem_prudencial").isNotNull()).groupBy(
        F.lit("name").alias("_kind"), F.col("nome_sem_prudencial").alias("_key")
    ).agg(F.count(F.lit(1)).alias("n"), F.min(found).alias("found")).where(F.col("n") == 1).drop("n")
    short = F.col("cnpj_if").rlike(r"\A[0-9]{1,7}\z")
    name = F.regexp_replace(repair_mojibake(F.col("instituicao_financeira")), r" \(conglomerado\)\z", "")
    orphans = find_orphan_complaints(rankings, registry).drop("reason")
    keyed = orphans.withColumn("_kind", F.when(F.col("cnpj_if").isNull(), "name").when(short, "id")).withColumn(
        "_key", F.when(F.col("cnpj_if").isNull(), name).when(short, padded_tax_id(F.col("cnpj_if")))
    )
    return keyed.join(by_id.unionByName(by_name), ["_kind", "_key"], "left").select(
        *RANKING_TABLE_COLUMNS, F.col("found.cnpj").alias("recovered_cnpj"), "found.segmento"
    )


def totals_by_segment_quarter(current: DataFrame, trusted_banks: DataFrame) -> DataFrame:
    """Institutions, complaints and clients per registry segment and quarter, from current rows."""
    matched = match_complaints_to_banks(current, trusted_banks)
    return matched.groupBy("segmento", "ano", "trimestre").agg(
        F.count_distinct("cnpj_if").alias("n_institutions"),
        F.sum("quantidade_total_de_reclamacoes").alias("total_complaints"),
        F.sum("quantidade_total_de_clientes_ccs_e_scr").alias("total_clients"),
    )


def complaint_rates(current: DataFrame, trusted_banks: DataFrame) -> DataFrame:
    """Complaints per million registered clients per registry segment and quarter.

    Only current rows with both a complaint total and a client total count, so
    the rate compares like with like; the rate is NULL when those clients sum
    to zero.
    """
    matched = match_complaints_to_banks(current, trusted_banks).where(
        F.col("quantidade_total_de_reclamacoes").isNotNull()
        & F.col("quantidade_total_de_clientes_ccs_e_scr").isNotNull()
    )
    totals = matched.groupBy("segmento", "ano", "trimestre").agg(
        F.count_distinct("cnpj_if").alias("n_institutions"),
        F.sum("quantidade_total_de_reclamacoes").alias("complaints"),
        F.sum("quantidade_total_de_clientes_ccs_e_scr").alias("clients"),
    )
    rate = F.when(F.col("clients") > 0, F.col("complaints") * 1e6 / F.col("clients"))
    return totals.withColumn("complaints_per_million_clients", rate)


def index_trend(current: DataFrame, k: int = 10) -> DataFrame:
    """Quarter-over-quarter change of each institution's index and complaint total, with the largest jumps flagged.

    For every (cnpj_if, categoria, tipo) the current rows are ordered by year
    and quarter and compared with the quarter directly before; if that one is
    missing, there is no change to state (a window over one institution's
    quarters, so it stays small).  ``jump_rank`` is 1..k for the
    ``k`` largest absolute index changes of each quarter (ties by cnpj_if,
    categoria, tipo) and NULL otherwise; that top-k is computed on its own, so
    Spark keeps only k rows per quarter and task before shuffling.
    """
    series = Window.partitionBy("cnpj_if", "categoria", "tipo").orderBy("ano", "trimestre")
    number = F.col("ano") * 4 + F.substring("trimestre", 1, 1).cast("int")
    follows = F.lag(number).over(series) == number - 1
    trend = current.select(
        "cnpj_if", "categoria", "tipo", "ano", "trimestre", "indice",
        F.when(follows, F.lag("indice").over(series)).alias("previous_indice"),
        F.col("quantidade_total_de_reclamacoes").alias("total_complaints"),
        F.when(follows, F.lag("quantidade_total_de_reclamacoes").over(series)).alias("previous_total_complaints"),
    ).withColumn("indice_change", F.col("indice") - F.col("previous_indice")).withColumn(
        "complaints_change", F.col("total_complaints") - F.col("previous_total_complaints")
    )
    quarter = Window.partitionBy("ano", "trimestre").orderBy(
        F.abs("indice_change").desc(), "cnpj_if", "categoria", "tipo"
    )
    jumps = (
        trend.where(F.col("indice_change").isNotNull())
        .withColumn("jump_rank", F.row_number().over(quarter))
        .where(F.col("jump_rank") <= k)
        .select("cnpj_if", "categoria", "tipo", "ano", "trimestre", F.col("jump_rank").cast("int"))
    )
    return trend.join(jumps, ["cnpj_if", "categoria", "tipo", "ano", "trimestre"], "left").select(
        "cnpj_if", "categoria", "tipo", "ano", "trimestre", "indice", "previous_indice", "indice_change",
        "total_complaints", "previous_total_complaints", "complaints_change", "jump_rank",
    )


def top_by_complaints(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with most complaints per (ano, trimestre), ties by cnpj_if, categoria, tipo.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per quarter in every
    map task before the shuffle, so a crowded quarter does not load one task.
    """
    w = Window.partitionBy("ano", "trimestre").orderBy(
        F.col("quantidade_total_de_reclamacoes").desc(), "cnpj_if", "categoria", "tipo"
    )
    ranked = current.where(F.col("quantidade_total_de_reclamacoes").isNotNull()).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        "ano", "trimestre", "rank", "cnpj_if", "categoria", "tipo", "instituicao_financeira",
        "quantidade_total_de_reclamacoes",
    )


def revision_history(rankings: DataFrame) -> DataFrame:
    """Every distinct publication of each ranking key in load order, with the count columns that changed.

    Exact repeats collapse.  ``revision`` numbers a key's rows from 1 by
    ``loaded_at``, then ``source_file``, then the remaining columns (NULL
    first); ``changed_columns`` lists, in table order, the index and count
    columns whose value differs from the previous revision (NULL-safe; empty
    for the first).  A key has one row per publication, so the window over the
    key stays small however large the table grows.
    """
    keyed, _ = split_null_keys(rankings)
    distinct = keyed.select(*RANKING_TABLE_COLUMNS).distinct()
    tracked = ["indice", *QUANTITY_COLUMNS]
    rest = [c for c in RANKING_TABLE_COLUMNS if c not in RANKING_KEY and c not in ("loaded_at", "source_file")]
    w = Window.partitionBy(*RANKING_KEY).orderBy(
        "loaded_at", "source_file", *[F.col(c).asc_nulls_first() for c in rest]
    )
    has_previous = F.lag(F.lit(True)).over(w).isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(has_previous & ~F.col(c).eqNullSafe(F.lag(F.col(c)).over(w)), F.lit(c)) for c in tracked
    ]))
    return distinct.select(
        *RANKING_KEY, F.row_number().over(w).cast("int").alias("revision"), "loaded_at", "source_file",
        "instituicao_financeira", *tracked, changed.alias("changed_columns"),
    )


def ranking_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return revision_history(read_table(spark, source_dir, "complaint_rankings"))


def number_rankings(rankings: DataFrame) -> DataFrame:
    """Gapless ``row_id`` from 1 in load order, then source, key and value columns (NULL first)."""
    order_cols = ["loaded_at", "source_file", "cnpj_if", "ano", "trimestre", "categoria", "tipo",
                  "instituicao_financeira", "indice", *QUANTITY_COLUMNS]
    return assign_ids(rankings.select(*RANKING_TABLE_COLUMNS), [F.col(c).asc_nulls_first() for c in order_cols])


CURRENT_RANKINGS = ("trusted", "reclamacoes_atuais")


def _table_root(lake_root: str) -> str:
    return layer_path(lake_root, *CURRENT_RANKINGS)


RUN_SCHEMA = (
    "run_year: int, n_read: bigint, n_quarantined: bigint, n_inserted: bigint, n_replaced: bigint, n_current: bigint, "
    "inputs: array<string>, outputs: array<string>"
)
MANIFEST_SCHEMA = f"version string, years map<int, string>, published_at timestamp, run struct<{RUN_SCHEMA}>"


def _publications(spark: SparkSession, table_root: str) -> DataFrame:
    """Every publication of the current-rankings table."""
    # An empty manifest is laid down once, so the first read finds a table rather than no folder.
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("ignore").parquet(f"{table_root}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table_root}/_manifest")


def _latest_manifest(spark: SparkSession, table_root: str) -> dict[int, str]:
    """Year -> folder of the current-rankings version last published (empty before the first)."""
    log = _publications(spark, table_root)
    latest = log.orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1).collect()
    return dict(latest[0]["years"]) if latest else {}


def _read_years(spark: SparkSession, manifest: dict[int, str]) -> DataFrame:
    parts = [
        spark.read.parquet(path).withColumn("ano", F.lit(year).cast("int")) for year, path in sorted(manifest.items())
    ]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table.select(*RANKING_TABLE_COLUMNS)


def read_current_rankings(spark: SparkSession, lake_root: str) -> DataFrame:
    """The published current-rankings table: each year read from the folder the latest manifest names."""
    manifest = _latest_manifest(spark, _table_root(lake_root))
    if not manifest:
        raise FileNotFoundError("the current-rankings table has no published version")
    return _read_years(spark, manifest)


def upsert_into_lake(spark: SparkSession, incoming: DataFrame, lake_root: str, run: tuple | None = None) -> DataFrame:
    """Merge a ranking publication into the lake's current-rankings table and return the whole table.

    Rows with a NULL key part go to the quarantine.  The table is kept per
    year: only the years the publication touches are read and merged with the
    new rows, and they are written as a new version folder.  Publishing
    appends one manifest row naming the folder of every year (the list is
    bounded by the number of years), so readers see either the old or the new
    table, never a partial one, and untouched years are never rewritten.
    Merging the same rows again publishes equal rows.  The record of a merge
    ``run`` becomes visible with its publication.
    """
    keyed, bad = split_null_keys(incoming)
    store_quarantine(bad, lake_root, f"reclamacoes_null_key/{uuid.uuid4().hex}")
    table_root = _table_root(lake_root)
    manifest = _latest_manifest(spark, table_root)
    # The years a publication touches: a handful of values, bounded by the calendar.
    touched = sorted(r["ano"] for r in keyed.select("ano").distinct().collect())
    rows = keyed.select(*RANKING_TABLE_COLUMNS)
    previous = [year for year in touched if year in manifest]
    if previous:
        rows = _read_years(spark, {year: manifest[year] for year in previous}).unionByName(rows)
    years = _publish_years(spark, current_rankings(rows), touched, manifest, table_root, run)
    return _read_years(spark, years) if years else rows


def _publish_years(
    spark: SparkSession, rows: DataFrame, written: list[int], manifest: dict[int, str], table_root: str, run: tuple | None = None
) -> dict[int, str]:
    """Store ``rows``, all those of the years ``written``, as a new version, and name it for these years in the manifest."""
    version = uuid.uuid4().hex
    folder = f"{table_root}/_v/{version}"
    rows.write.mode("errorifexists").partitionBy("ano").parquet(folder)
    years = {**manifest, **{year: f"{folder}/ano={year}" for year in written}}
    entry = spark.createDataFrame([(version, years, None, run)], MANIFEST_SCHEMA).withColumn(
        "published_at", F.current_timestamp()
    )
    entry.write.mode("append").parquet(f"{table_root}/_manifest")
    return years


def replace_years(spark: SparkSession, rankings: DataFrame, lake_root: str, arrived_since: datetime) -> DataFrame:
    """Replace the years for which publications arrived since a given time by what all ``rankings`` say of them.

    Only the rows of those years are read from ``rankings``; the files of all
    other years stay as they are.  Readers see a year either before or after.
    Returns a row per stored year: (ano, replaced, n_before, n_after, n_new,
    n_changed), the last two counting keys that the year lacked, and keys whose
    row differs in any column.
    """
    keyed, _ = split_null_keys(rankings)
    arrived = keyed.where(F.col("loaded_at") >= F.lit(arrived_since)).select("ano").distinct()
    touched = sorted(row["ano"] for row in arrived.collect())  # few values, bounded by the calendar
    table_root = _table_root(lake_root)
    before = _latest_manifest(spark, table_root)
    after = _publish_years(spark, current_rankings(keyed.where(F.col("ano").isin(touched))), touched, before, table_root)
    others = [c for c in RANKING_TABLE_COLUMNS if c not in RANKING_KEY]

    def side(years: dict[int, str], name: str) -> DataFrame:
        if not years:
            return spark.createDataFrame([], keyed.select(*RANKING_KEY).schema).withColumn(name, F.struct(*[F.lit(None).alias(c) for c in others]))
        return _read_years(spark, years).select(*RANKING_KEY, F.struct(*others).alias(name))

    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    differs = reduce(Column.__or__, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in others])
    compared = side({year: path for year, path in before.items() if year in touched}, "old").join(
        side({year: after[year] for year in touched}, "new"), list(RANKING_KEY), "full"
    )
    counts = compared.groupBy("ano").agg(
        F.lit(True).alias("replaced"), F.count_if(old).alias("n_before"), F.count_if(new).alias("n_after"),
        F.count_if(new & ~old).alias("n_new"), F.count_if(new & old & differs).alias("n_changed"),
    )
    kept = {year: path for year, path in before.items() if year not in touched}
    if not kept:
        return counts
    same, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
    return counts.unionByName(_read_years(spark, kept).groupBy("ano").agg(
        F.lit(False).alias("replaced"), same.alias("n_before"), same.alias("n_after"), none.alias("n_new"), none.alias("n_changed")
    ))


YEARS_REPLACED_SINCE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def ranking_years_replaced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rankings known before 2024, then replace the years that later publications are about."""
    rankings, root = read_table(spark, source_dir, "complaint_rankings"), run_dir(spark, "ranking_years_replaced")
    upsert_into_lake(spark, rankings.where(F.col("loaded_at") < F.lit(YEARS_REPLACED_SINCE)), root)
    return replace_years(spark, rankings, root, YEARS_REPLACED_SINCE)


def merge_runs(spark: SparkSession, lake_root: str) -> DataFrame:
    """The record of every merge run: its year, row and key counts, and the datasets read and written."""
    return _publications(spark, _table_root(lake_root)).where(F.col("run").isNotNull()).select("run.*")


def merge_year(spark: SparkSession, rankings: DataFrame, lake_root: str, year: int, source: str) -> None:
    """Merge the rows loaded in one calendar year (UTC) into the lake's current rankings and record the run.

    A year that the history already holds is not merged again.  Table and record
    change together, so a run that broke off is repeated as if it had never
    begun.  ``source`` names the dataset read, for the record.
    """
    runs = merge_runs(spark, lake_root)
    if not runs.where(F.col("run_year") == year).isEmpty():
        return
    first, after = (F.lit(datetime(y, 1, 1, tzinfo=timezone.utc)) for y in (year, year + 1))
    incoming = rankings.where((F.col("loaded_at") >= first) & (F.col("loaded_at") < after))
    keys = incoming.groupBy(*RANKING_KEY).agg(F.count(F.lit(1)).alias("n"))
    manifest = _latest_manifest(spark, _table_root(lake_root))
    if manifest:
        held = _read_years(spark, manifest).select(*RANKING_KEY, F.lit(True).alias("held"))
        keys = keys.join(held, list(RANKING_KEY), "left")
    else:
        keys = keys.withColumn("held", F.lit(None).cast("boolean"))
    complete = reduce(Column.__and__, [F.col(k).isNotNull() for k in RANKING_KEY])
    counts = keys.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(~complete, F.col("n"))), F.lit(0)),
        F.count_if(complete & F.col("held").isNull()), F.count_if(F.col("held")),
    ).first()
    # Every run adds what it inserts, so the last one's total is the largest.
    n_before = runs.agg(F.max("n_current")).first()[0] or 0
    upsert_into_lake(spark, incoming, lake_root, (year, *counts, n_before + counts[2], [source], [".".join(CURRENT_RANKINGS)]))


def load_years(rankings: DataFrame) -> list[int]:
    """The calendar years (UTC) in which rows were loaded: few values."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return sorted(row["year"] for row in rankings.select(F.year(day).alias("year")).distinct().collect())


def ranking_merge_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the rankings year by year of loading, each run starting from the table the last one left."""
    rankings, root = read_table(spark, source_dir, "complaint_rankings"), lake_dir(spark, "ranking_merge_runs")
    for year in load_years(rankings):
        merge_year(spark, rankings, root, year, "complaint_rankings")
    return merge_runs(spark, root).drop("inputs", "outputs")


def orphan_complaints_recovered(spark: SparkSession, source_dir: str) -> DataFrame:
    return recover_orphans(read_table(spark, source_dir, "complaint_rankings"),
                           read_table(spark, source_dir, "bank_registry"))


def complaint_rankings_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the loaded rankings into the lake's current-rankings table; returns the current rows."""
    return upsert_into_lake(spark, read_table(spark, source_dir, "complaint_rankings"),
                            lake_dir(spark, "complaint_rankings_upsert"))


def complaints_matched_to_banks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link ranking rows to banks by tax id and store the result as trusted.db_reclamacoes."""
    banks = build_trusted_banks(read_table(spark, source_dir, "bank_registry"))
    matched = match_complaints_to_banks(read_table(spark, source_dir, "complaint_rankings"), banks)
    return store(spark, matched, run_dir(spark, "complaints_matched_to_banks"), "trusted", "db_reclamacoes")


def orphan_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return find_orphan_complaints(
        read_table(spark, source_dir, "complaint_rankings"), read_table(spark, source_dir, "bank_registry")
    )


def complaints_by_segment_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    banks = build_trusted_banks(read_table(spark, source_dir, "bank_registry"))
    return totals_by_segment_quarter(current_rankings(read_table(spark, source_dir, "complaint_rankings")), banks)


def complaint_rates_by_segment_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    banks = build_trusted_banks(read_table(spark, source_dir, "bank_registry"))
    return complaint_rates(current_rankings(read_table(spark, source_dir, "complaint_rankings")), banks)


def institution_index_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return index_trend(current_rankings(read_table(spark, source_dir, "complaint_rankings")))


def top_institutions_by_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_by_complaints(current_rankings(read_table(spark, source_dir, "complaint_rankings")))


def ranking_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return number_rankings(read_table(spark, source_dir, "complaint_rankings"))


def complaint_rankings_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranking rows the upsert cannot key (a NULL part of the natural key), kept for review."""
    return split_null_keys(read_table(spark, source_dir, "complaint_rankings"))[1]


_ALL = ", ".join(RANKING_TABLE_COLUMNS)
_REST_DESC = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in RANKING_TABLE_COLUMNS
    if c not in RANKING_KEY and c not in ("loaded_at", "source_file")
)

COMPLAINT_RANKINGS_UPSERT_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cnpj_if, ano, trimestre, categoria, tipo
           ORDER BY loaded_at DESC, source_file DESC, {_REST_DESC}) AS rn
  FROM complaint_rankings
  WHERE cnpj_if IS NOT NULL AND ano IS NOT NULL AND trimestre IS NOT NULL AND categoria IS NOT NULL AND tipo IS NOT NULL
) WHERE rn = 1
"""

COMPLAINTS_MATCHED_TO_BANKS_SQL = f"""
WITH tb AS ({TRUSTED_BANKS_SQL})
SELECT k.*, tb.segmento FROM complaint_rankings k JOIN tb ON k.cnpj_if = tb.cnpj
"""

ORPHAN_COMPLAINTS_SQL = """
SELECT k.*, CASE WHEN k.cnpj_if IS NULL THEN 'null_key' ELSE 'not_in_registry' END AS reason
FROM complaint_rankings k
WHERE k.cnpj_if IS NULL OR NOT EXISTS (SELECT 1 FROM bank_registry b WHERE b.cnpj = k.cnpj_if)
"""

COMPLAINTS_BY_SEGMENT_QUARTER_SQL = f"""
WITH tb AS ({TRUSTED_BANKS_SQL}), cur AS ({COMPLAINT_RANKINGS_UPSERT_SQL})
SELECT tb.segmento, cur.ano, cur.trimestre, count(DISTINCT cur.cnpj_if) AS n_institutions,
       sum(cur.quantidade_total_de_reclamacoes) AS total_complaints,
       sum(cur.quantidade_total_de_clientes_ccs_e_scr) AS total_clients
FROM cur JOIN tb ON cur.cnpj_if = tb.cnpj
GROUP BY tb.segmento, cur.ano, cur.trimestre
"""

COMPLAINT_RATES_BY_SEGMENT_QUARTER_SQL = f"""
WITH tb AS ({TRUSTED_BANKS_SQL}), cur AS ({COMPLAINT_RANKINGS_UPSERT_SQL}),
t AS (
  SELECT tb.segmento, cur.ano, cur.trimestre, count(DISTINCT cur.cnpj_if) AS n_institutions,
         sum(cur.quantidade_total_de_reclamacoes) AS complaints,
         sum(cur.quantidade_total_de_clientes_ccs_e_scr) AS clients
  FROM cur JOIN tb ON cur.cnpj_if = tb.cnpj
  WHERE cur.quantidade_total_de_reclamacoes IS NOT NULL AND cur.quantidade_total_de_clientes_ccs_e_scr IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN clients > 0 THEN complaints * 1e6 / clients END AS complaints_per_million_clients FROM t
"""

INSTITUTION_INDEX_TREND_SQL = f"""
WITH cur AS ({COMPLAINT_RANKINGS_UPSERT_SQL}),
trend AS (
  SELECT cnpj_if, categoria, tipo, ano, trimestre, indice,
         CASE WHEN lag(number) OVER s = number - 1 THEN lag(indice) OVER s END AS previous_indice,
         quantidade_total_de_reclamacoes AS total_complaints,
         CASE WHEN lag(number) OVER s = number - 1
              THEN lag(quantidade_total_de_reclamacoes) OVER s END AS previous_total_complaints
  FROM (SELECT *, ano * 4 + CAST(left(trimestre, 1) AS INTEGER) AS number FROM cur)
  WINDOW s AS (PARTITION BY cnpj_if, categoria, tipo ORDER BY ano, trimestre)
), changes AS (
  SELECT *, indice - previous_indice AS indice_change,
         total_complaints - previous_total_complaints AS complaints_change
  FROM trend
), jumps AS (
  SELECT cnpj_if, categoria, tipo, ano, trimestre, CAST(jump_rank AS INTEGER) AS jump_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY ano, trimestre
                                 ORDER BY abs(indice_change) DESC, cnpj_if, categoria, tipo) AS jump_rank
    FROM changes WHERE indice_change IS NOT NULL
  ) WHERE jump_rank <= 10
)
SELECT c.cnpj_if, c.categoria, c.tipo, c.ano, c.trimestre, c.indice, c.previous_indice, c.indice_change,
       c.total_complaints, c.previous_total_complaints, c.complaints_change, j.jump_rank
FROM changes c LEFT JOIN jumps j USING (cnpj_if, categoria, tipo, ano, trimestre)
"""

TOP_INSTITUTIONS_BY_COMPLAINTS_SQL = f"""
WITH cur AS ({COMPLAINT_RANKINGS_UPSERT_SQL})
SELECT ano, trimestre, rank, cnpj_if, categoria, tipo, instituicao_financeira, quantidade_total_de_reclamacoes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano, trimestre
             ORDER BY quantidade_total_de_reclamacoes DESC, cnpj_if, categoria, tipo) AS INTEGER) AS rank
  FROM cur WHERE quantidade_total_de_reclamacoes IS NOT NULL
) WHERE rank <= 10
"""

_ORDER_NULLS_FIRST = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["loaded_at", "source_file", "cnpj_if", "ano", "trimestre", "categoria", "tipo",
              "instituicao_financeira", "indice", *QUANTITY_COLUMNS]
)

RANKING_ROW_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER_NULLS_FIRST}) AS row_id, {_ALL} FROM complaint_rankings
"""


COMPLAINT_RANKINGS_QUARANTINE_SQL = """
SELECT * FROM complaint_rankings
WHERE cnpj_if IS NULL OR ano IS NULL OR trimestre IS NULL OR categoria IS NULL OR tipo IS NULL
"""

_TRACKED = ["indice", *QUANTITY_COLUMNS]
_REST_ASC = ", ".join(
    f"{c} ASC NULLS FIRST" for c in RANKING_TABLE_COLUMNS
    if c not in RANKING_KEY and c not in ("loaded_at", "source_file")
)
_CHANGED = ", ".join(
    f"CASE WHEN rn > 1 AND {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _TRACKED
)

RANKING_REVISION_HISTORY_SQL = f"""
SELECT cnpj_if, ano, trimestre, categoria, tipo, CAST(rn AS INTEGER) AS revision, loaded_at, source_file,
       instituicao_financeira, {", ".join(_TRACKED)},
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
FROM (
  SELECT *, row_number() OVER w AS rn
  FROM (SELECT DISTINCT {_ALL} FROM complaint_rankings
        WHERE cnpj_if IS NOT NULL AND ano IS NOT NULL AND trimestre IS NOT NULL AND categoria IS NOT NULL
              AND tipo IS NOT NULL)
  WINDOW w AS (PARTITION BY cnpj_if, ano, trimestre, categoria, tipo ORDER BY loaded_at, source_file, {_REST_ASC})
)
WINDOW w AS (PARTITION BY cnpj_if, ano, trimestre, categoria, tipo ORDER BY loaded_at, source_file, {_REST_ASC})
"""

ORPHAN_COMPLAINTS_RECOVERED_SQL = f"""
WITH tb AS ({TRUSTED_BANKS_SQL}),
names AS (
  SELECT nome_sem_prudencial AS nome, min(cnpj) AS cnpj, min(segmento) AS segmento
  FROM tb WHERE nome_sem_prudencial IS NOT NULL GROUP BY ALL HAVING count(*) = 1
)
SELECT {_ALL}, coalesce(i.cnpj, n.cnpj) AS recovered_cnpj,
       CASE WHEN i.cnpj IS NOT NULL THEN i.segmento ELSE n.segmento END AS segmento
FROM (SELECT {_ALL} FROM ({ORPHAN_COMPLAINTS_SQL})) o
LEFT JOIN (SELECT cnpj, segmento FROM tb) i(cnpj, segmento)
  ON regexp_full_match(o.cnpj_if, '[0-9]{{1,7}}') AND i.cnpj = lpad(o.cnpj_if, 8, '0')
LEFT JOIN (SELECT nome, cnpj, segmento FROM names) n(nome, cnpj, segmento)
  ON o.cnpj_if IS NULL AND n.nome = regexp_replace({repaired_sql('o.instituicao_financeira')}, ' \\(conglomerado\\)$', '')
"""


_KNOWN_BEFORE = COMPLAINT_RANKINGS_UPSERT_SQL.replace(
    "FROM complaint_rankings", f"FROM (SELECT * FROM complaint_rankings WHERE loaded_at < TIMESTAMPTZ '{YEARS_REPLACED_SINCE}')"
)
_DIFFERS = " OR ".join(f"b.{c} IS DISTINCT FROM n.{c}" for c in RANKING_TABLE_COLUMNS if c not in RANKING_KEY)

RANKING_YEARS_REPLACED_SQL = f"""
WITH b AS ({_KNOWN_BEFORE}), n AS ({COMPLAINT_RANKINGS_UPSERT_SQL}),
touched AS (SELECT DISTINCT ano FROM n WHERE ano IN (
  SELECT ano FROM complaint_rankings WHERE loaded_at >= TIMESTAMPTZ '{YEARS_REPLACED_SINCE}'
  AND cnpj_if IS NOT NULL AND trimestre IS NOT NULL AND categoria IS NOT NULL AND tipo IS NOT NULL))
SELECT ano, true AS replaced, count(b.cnpj_if) AS n_before, count(n.cnpj_if) AS n_after,
       count_if(b.cnpj_if IS NULL) AS n_new, count_if(b.cnpj_if IS NOT NULL AND ({_DIFFERS})) AS n_changed
FROM b FULL JOIN n USING (cnpj_if, ano, trimestre, categoria, tipo) WHERE ano IN (FROM touched) GROUP BY ano
UNION ALL
SELECT ano, false, count(*), count(*), 0, 0 FROM b WHERE ano NOT IN (FROM touched) GROUP BY ano
"""
