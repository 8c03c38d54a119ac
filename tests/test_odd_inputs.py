"""Inputs at the edge of what the lake's jobs accept; all rows are made up for the tests."""
from lakeingest.operators.quality import Rule, evaluate_rules, evaluate_suite
from lakeingest.plans.rankings import index_trend, upsert_into_lake


def test_sets_are_compared_in_the_columns_type(spark):
    df = spark.createDataFrame([(1.0, True, "None"), (2.0, False, "a")], "n double, b boolean, t string")
    args = {"n": "[1]", "b": "[true]", "t": "[null]"}
    rules = [Rule(i, "t", column, "in_set", arg) for i, (column, arg) in enumerate(args.items())]
    rules += [Rule(7, "t", "n", "in_set", None), Rule(8, "t", "n", "not_null", None)]
    report = {r.rule_id: (r.n_unexpected, r.success) for r in evaluate_rules(spark, df, rules).collect()}
    assert report == {0: (1, False), 1: (1, False), 2: (2, False), 7: (None, False), 8: (0, True)}


def test_an_empty_suite_gives_an_empty_report(spark):
    assert evaluate_rules(spark, spark.range(3), []).count() == 0
    assert evaluate_suite(spark, {}, []).count() == 0


def test_an_upsert_of_no_rows_gives_an_empty_table(spark, data_root, tmp_path):
    rankings = spark.read.parquet(f"{data_root}/sf0.001/complaint_rankings.parquet")
    assert upsert_into_lake(spark, rankings.where("false"), str(tmp_path)).count() == 0


def test_a_missing_quarter_leaves_no_change(spark):
    rows = [("1", "c", "t", 2020, "3º", 1.0, 10), ("1", "c", "t", 2020, "4º", 3.0, 11), ("1", "c", "t", 2021, "2º", 9.0, 12)]
    schema = "cnpj_if string, categoria string, tipo string, ano int, trimestre string, indice double, quantidade_total_de_reclamacoes long"
    trend = index_trend(spark.createDataFrame(rows, schema)).orderBy("ano", "trimestre").collect()
    assert [(r.indice_change, r.complaints_change) for r in trend] == [(None, None), (2.0, 1), (None, None)]
