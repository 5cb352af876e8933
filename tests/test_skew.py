"""A patient holding a third of all rows: joins split it, results stay whole.

The rows are made up for the test.  Runtime skew thresholds are lowered to
this small size so that adaptive execution treats the hot patient as it
would at scale.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fhirlake.operators import quality, views
from fhirlake.sources.schemas import CONDITIONS, OBSERVATIONS, PATIENTS

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skewed(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    n = 30000
    obs = spark.range(n).select(
        F.concat(F.lit("o"), F.col("id")).alias("observation_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("p"), F.col("id") % 997)).alias("patient_id"),
        F.lit(None).cast("string").alias("encounter_id"),
        F.lit("4548-4").alias("loinc_code"),
        F.lit("Hemoglobin A1c").alias("lab_display"),
        (F.lit(5.0) + (F.col("id") % 50) / 10).alias("value"),
        F.lit("%").alias("unit"),
        F.lit("2021-01-01").alias("effective_date"),
        F.lit("final").alias("status"),
    ).select([F.col(f.name).cast(f.dataType) for f in OBSERVATIONS.fields])
    conds = spark.createDataFrame(
        [("c1", "hot", None, "Diabetes mellitus type 2", None, None)]
        + [(f"c{i}", f"p{i}", None, "Diabetes", None, None) for i in range(2, 400)],
        CONDITIONS,
    )
    pats = spark.range(997).select(F.concat(F.lit("p"), F.col("id")).alias("patient_id")).select(
        "patient_id", *[F.lit(None).cast("string").alias(c) for c in PATIENTS.fieldNames()[1:]]
    )
    yield obs, conds, pats
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_patient_is_split_and_rows_are_whole(spark, skewed):
    obs, conds, _ = skewed
    trend = views.a1c_trend(obs, conds)
    assert trend.count() == 30000
    assert trend.where("patient_id = 'hot'").count() == 10000
    assert trend.where("patient_id = 'hot' AND is_diabetic = 1").count() == 10000
    flagged = views.cohort_flag(
        obs.select("patient_id", "observation_id"), views.diabetes_cohort(conds), raw_rows=True
    )
    assert "skew=true" in final_plan(flagged)


def test_orphans_of_a_hot_key_are_all_listed(spark, skewed):
    obs, _, pats = skewed
    tables = {"patients": pats, "observations": obs}
    rules = [quality.LinkRule("observations", "patient_id", "patients", "patient_id")]
    rows = quality.orphan_rows(tables, rules)
    assert "skew=true" in final_plan(rows)
    assert rows.count() == 10000
    summary = quality.dq_referential_integrity(tables, rules).collect()[0]
    assert summary.orphan_records == 10000 and summary.status == "FAIL"


def test_hot_encounter_is_split_in_labs_per_encounter(spark, skewed):
    from fhirlake.operators.analytics import labs_per_encounter
    from fhirlake.sources.schemas import ENCOUNTERS

    obs, _, _ = skewed
    obs = obs.withColumn(
        "encounter_id",
        F.when(F.col("patient_id") == "hot", F.lit("e-hot")).otherwise(F.concat(F.lit("e"), F.col("patient_id"))),
    )
    enc = spark.createDataFrame(
        [("e-hot", "hot", "inpatient", None, None)]
        + [(f"ep{i}", f"p{i}", "ambulatory", None, None) for i in range(997)],
        ENCOUNTERS,
    )
    out = labs_per_encounter(enc, obs)
    assert "skew=true" in final_plan(out)
    got = {r.encounter_class: (r.encounters, r.labs_ordered) for r in out.collect()}
    assert got == {"inpatient": (1, 10000), "ambulatory": (997, 20000)}
