"""Queries without exact SQL: estimates, the risk model and whole-job runs."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fhirlake.functions import mean_half_up, pct_half_up, ratio_half_up
from fhirlake.operators import flatten as FL
from fhirlake.operators import model, quality, views
from fhirlake.plans import entrypoints as E
from fhirlake.sources.tables import read_table


def folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def half_up(x: Decimal, dp: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-dp), rounding=ROUND_HALF_UP))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=50, max_size=200))
def test_ratio_rounding_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(pct_half_up(df.n, df.d, 2), ratio_half_up(df.n, df.d, 1)).collect()
    for (n, d), (p, r) in zip(pairs, got):
        assert p == half_up(Decimal(100 * n) / Decimal(d), 2)
        assert r == half_up(Decimal(n) / Decimal(d), 1)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(st.integers(-50000, 50000), min_size=1, max_size=7), min_size=20, max_size=60))
def test_mean_rounding_matches_decimal(spark, groups):
    rows = [(g, v / 100) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(mean_half_up(F.col("v"), 2).alias("m")).collect()}
    for g, vals in enumerate(groups):
        exact = Decimal(sum(vals)) / Decimal(100 * len(vals))
        sign = -1 if exact < 0 else 1
        assert got[g] == sign * half_up(abs(exact), 2)


def test_approx_distinct_counts_within_five_percent(spark):
    est = {r.condition_display: r.patients_affected_est
           for r in E.approx_condition_prevalence(spark, folder()).collect()}
    c = read_table(spark, folder(), "conditions")
    exact = {r.condition_display: r.n for r in c.where("condition_display is not null")
             .groupBy("condition_display").agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n
    years = {r.year: r for r in E.approx_distinct_patients_by_year(spark, folder()).collect()}
    e = read_table(spark, folder(), "encounters").where("encounter_start is not null")
    for r in e.groupBy(F.substring("encounter_start", 1, 4).alias("year")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("p")).collect():
        assert years[r.year].n_encounters == r.n
        assert abs(years[r.year].n_patients_est - r.p) <= 0.05 * r.p


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_quantiles_rank_error(spark):
    o = read_table(spark, folder(), "observations").where(
        "loinc_code is not null and value is not null and not isnan(value)")
    values = {}
    for r in o.select("loinc_code", "value").collect():
        values.setdefault(r.loinc_code, []).append(r.value)
    for r in E.approx_lab_quantiles(spark, folder()).collect():
        vals = values[r.loinc_code]
        assert r.n_values == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)
    t = E.approx_high_utilizer_threshold(spark, folder()).collect()[0]
    counts = [r[1] for r in read_table(spark, folder(), "encounters").groupBy("patient_id").count().collect()]
    assert t.n_groups == len(counts)
    assert _rank_ok(counts, t.threshold_est, 0.9)


def test_risk_model_separates_held_out_patients_and_is_repeatable(spark):
    scores = E.diabetes_risk_model(spark, folder())
    conditions = read_table(spark, folder(), "conditions")
    cohort = views.diabetes_cohort(conditions).where("patient_id is not null").withColumn("label", F.lit(1.0))
    held = scores.join(cohort, "patient_id", "left").fillna(0.0, ["label"]).where(
        model.held_out(F.col("patient_id")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.75
    first = {r.patient_id: r.score for r in scores.collect()}
    again = {r.patient_id: r.score for r in E.diabetes_risk_model(spark, folder()).collect()}
    assert first == again
    assert all(0.0 <= s <= 1.0 for s in first.values())


@pytest.mark.parametrize("name", ["sf0.001"])
def test_batch_run_returns_the_report_of_its_flat_tables(spark, name):
    got = E.ehr_batch_run(spark, folder(name))
    lines = E._bundles(spark, folder(name))
    tables = {t: FL.flatten_table(lines, t) for t in ("patients", "conditions", "encounters", "observations")}
    want = quality.dq_report(tables)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
    again = E.ehr_batch_run(spark, folder(name))
    assert sorted(map(tuple, again.collect()), key=key) == sorted(map(tuple, got.collect()), key=key)


def test_quality_run_equals_report(spark):
    got = E.quality_report_run(spark, folder("sf0.001"))
    want = E.dq_report(spark, folder("sf0.001"))
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
