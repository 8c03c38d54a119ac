"""Data-quality rules and their evaluation.

Rules are data (one row each).  All row-level rules on a table are counted in
one aggregate over it, so a suite costs one scan plus one grouped pass per
primary-key rule; only the report, one row per rule, reaches the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StringType, StructField, StructType

RULE_KINDS = ("column_exists", "not_null", "in_set", "max_length", "primary_key")

REPORT_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("rule", StringType()),
        StructField("n_rows", LongType()),
        StructField("n_unexpected", LongType()),
        StructField("success", BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    column_name: str
    rule: str
    arg: str | None = None


def expect_column(table: str, column: str, rule_id: int) -> Rule:
    return Rule(rule_id, table, column, "column_exists")


def expect_not_null(table: str, column: str, rule_id: int) -> Rule:
    return Rule(rule_id, table, column, "not_null")


def expect_in_set(table: str, column: str, values, rule_id: int) -> Rule:
    return Rule(rule_id, table, column, "in_set", json.dumps(list(values), ensure_ascii=False))


def expect_max_length(table: str, column: str, n: int, rule_id: int) -> Rule:
    return Rule(rule_id, table, column, "max_length", str(n))


def expect_primary_key(table: str, column: str, rule_id: int) -> Rule:
    return Rule(rule_id, table, column, "primary_key")


def rules_from_table(expectations: DataFrame) -> list[Rule]:
    """Read a rule suite (rule_id, table_name, column_name, rule, arg); suites are small by nature."""
    rows = expectations.select("rule_id", "table_name", "column_name", "rule", "arg").collect()
    return [Rule(int(r.rule_id), r.table_name, r.column_name, r.rule, r.arg) for r in rows]


def column_named(name: str) -> Column:
    """A top-level column by its literal name (dots and spaces are part of the name)."""
    return F.col("`" + name.replace("`", "``") + "`")


def _unexpected(rule: Rule, c: Column, kind: DataType) -> Column:
    """Count of unexpected rows for a row-level rule on an existing column of type ``kind``.

    NULL if the rule lacks the argument it needs.  Members of a set are read in
    the column's own type, so 1.0 is in ``[1]``; a JSON null allows nothing.
    """
    if rule.rule in ("in_set", "max_length") and rule.arg is None:
        return F.lit(None).cast("bigint")
    if rule.rule == "column_exists":
        return F.lit(0).cast("bigint")
    if rule.rule == "not_null":
        return F.count_if(c.isNull())
    if rule.rule == "in_set":
        allowed = F.from_json(F.lit(rule.arg), ArrayType(kind))
        return F.count_if(c.isNotNull() & ~F.coalesce(F.array_contains(allowed, c), F.lit(False)))
    if rule.rule == "max_length":
        return F.count_if(c.isNotNull() & (F.length(c.cast("string")) > int(rule.arg)))
    raise ValueError(f"unknown rule kind {rule.rule!r}")


def _report_row(rule: Rule, n_rows: Column, n_unexpected: Column) -> Column:
    return F.struct(
        F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
        F.lit(rule.table_name).alias("table_name"),
        F.lit(rule.column_name).alias("column_name"),
        F.lit(rule.rule).alias("rule"),
        n_rows.cast("bigint").alias("n_rows"),
        n_unexpected.cast("bigint").alias("n_unexpected"),
        F.coalesce(n_unexpected == 0, F.lit(False)).alias("success"),
    )


def evaluate_rules(spark: SparkSession, df: DataFrame | None, rules: list[Rule]) -> DataFrame:
    """One report row per rule, all evaluated on ``df`` (``None`` when the table is missing).

    A missing column gives NULL ``n_unexpected`` and ``success`` false; a missing
    table also NULL ``n_rows``.  NULL values pass ``in_set`` and ``max_length``;
    ``primary_key`` counts rows whose value is NULL or repeated.
    """
    if df is None:
        return spark.createDataFrame(
            [(r.rule_id, r.table_name, r.column_name, r.rule, None, None, False) for r in rules], REPORT_SCHEMA
        )
    columns = set(df.columns)
    parts: list[DataFrame] = [] if rules else [spark.createDataFrame([], REPORT_SCHEMA)]
    row_rules = [r for r in rules if r.rule != "primary_key" or r.column_name not in columns]
    if row_rules:
        n_rows = F.count(F.lit(1))
        structs = [
            _report_row(
                r, n_rows, _unexpected(r, column_named(r.column_name), df.schema[r.column_name].dataType)
                if r.column_name in columns else F.lit(None)
            )
            for r in row_rules
        ]
        parts.append(df.agg(F.array(*structs).alias("report")).select(F.inline("report")))
    for r in rules:
        if r.rule == "primary_key" and r.column_name in columns:
            key = column_named(r.column_name)
            groups = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
            repeated = F.when(F.col("_key").isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0)
            n_rows = F.coalesce(F.sum("_n"), F.lit(0))
            row = _report_row(r, n_rows, F.coalesce(F.sum(repeated), F.lit(0)))
            parts.append(groups.agg(row.alias("r")).select("r.*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def evaluate_rules_per_group(df: DataFrame, rules: list[Rule], group_col: str) -> DataFrame:
    """One report row per rule and value of ``group_col``, each group judged by its own rows alone.

    All row-level rules are counted in one grouped aggregate; every primary-key
    rule adds one on (group, key).  The report starts with ``group_col``.
    """
    columns = set(df.columns)
    keys = [r for r in rules if r.rule == "primary_key" and r.column_name in columns]
    structs = [
        _report_row(
            r, F.count(F.lit(1)), _unexpected(r, column_named(r.column_name), df.schema[r.column_name].dataType)
            if r.column_name in columns else F.lit(None)
        )
        for r in rules if r not in keys
    ]
    empty = df.sparkSession.createDataFrame([], StructType([df.schema[group_col], *REPORT_SCHEMA]))
    parts = [df.groupBy(group_col).agg(F.array(*structs).alias("report")).select(group_col, F.inline("report"))] if structs else [empty]
    for r in keys:
        values = df.groupBy(group_col, column_named(r.column_name).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        repeated = F.when(F.col("_key").isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0)
        parts.append(values.groupBy(group_col).agg(_report_row(r, F.sum("_n"), F.sum(repeated)).alias("r")).select(group_col, "r.*"))
    return reduce(DataFrame.unionByName, parts)


def evaluate_suite(spark: SparkSession, tables: dict[str, DataFrame | None], rules: list[Rule]) -> DataFrame:
    """Evaluate every rule against the table it names; every rule runs even after another fails."""
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table_name, []).append(r)
    reports = [evaluate_rules(spark, tables.get(name), rs) for name, rs in by_table.items()]
    out = spark.createDataFrame([], REPORT_SCHEMA)
    for r in reports:
        out = out.unionByName(r)
    return out


class QualityGateError(ValueError):
    """Raised when a validated table, or the named dataset, fails a rule; carries the report rows."""

    def __init__(self, failed: list, report_path: str | None = None, dataset: str | None = None):
        self.failed = failed
        self.report_path = report_path
        names = ", ".join(f"{r['rule']}({r['column_name']})" for r in failed)
        super().__init__(f"quality gate failed{f' for {dataset}' if dataset else ''}: {names}")


def quality_gate(spark: SparkSession, df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return ``df`` when every rule passes on it; raise ``QualityGateError`` otherwise."""
    rows = [r.asDict() for r in evaluate_rules(spark, df, rules).collect()]
    failed = [r for r in rows if not r["success"]]
    if failed:
        raise QualityGateError(failed)
    return df
