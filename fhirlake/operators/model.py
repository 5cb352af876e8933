"""Risk scores for patients: diabetes from lab results, emergency visits from earlier records.

For diabetes, features are built per patient in one aggregate over observations (mean,
maximum and count of each chosen lab code, plus the overall number of valued
results), joined to one demographic row per patient (age from the birth
year, gender).  Conditions are used only for the training label, membership
of the diabetes cohort.  A logistic regression from Spark ML is fit on the
patients outside the held-out set and scores every patient with a valued lab
result.  Training and scoring are distributed; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirlake.functions.columns import to_micro
from fhirlake.operators.views import dedupe_patients, diabetes_cohort
from fhirlake.session import checkpointed

# Lab codes used as features: A1c, glucose, fasting glucose, creatinine,
# hemoglobin, BUN, cholesterol, systolic blood pressure, body weight.
FEATURE_LABS = (
    "4548-4",
    "2345-7",
    "1558-6",
    "2160-0",
    "718-7",
    "6299-2",
    "2093-3",
    "8480-6",
    "29463-7",
)

# Patients whose id ends in one of these characters are held out of training.
HELD_OUT_SUFFIXES = ("0", "1", "2", "3")

REFERENCE_YEAR = 2025


def held_out(patient_id):
    """Whether a patient id belongs to the evaluation set."""
    return F.substring(patient_id, -1, 1).isin(*HELD_OUT_SUFFIXES)


def lab_features(observations: DataFrame, labs: Sequence[str] = FEATURE_LABS) -> DataFrame:
    """Per patient with a valued result: mean, max and count per lab code."""
    v = F.col("value")
    valued = observations.where(F.col("patient_id").isNotNull() & v.isNotNull() & ~F.isnan(v))
    aggs = [F.count(F.lit(1)).alias("n_results")]
    for i, code in enumerate(labs):
        hit = F.when(F.col("loinc_code") == code, v)
        aggs += [
            (F.sum(to_micro(hit)).cast("double") / F.count(to_micro(hit))).alias(f"mean_{i}"),
            F.max(hit).alias(f"max_{i}"),
            F.count(hit).cast("double").alias(f"n_{i}"),
        ]
    return valued.groupBy("patient_id").agg(*aggs)


def demographic_features(patients: DataFrame) -> DataFrame:
    """One row per patient id: age from the birth year and gender indicators."""
    p = dedupe_patients(patients)
    year = F.substring("birth_date", 1, 4)
    age = F.when(year.rlike("^[0-9]{4}$"), F.lit(REFERENCE_YEAR) - year.cast("int"))
    return p.select(
        "patient_id",
        age.cast("double").alias("age"),
        (F.col("gender") == "female").cast("double").alias("is_female"),
        (F.col("gender") == "male").cast("double").alias("is_male"),
    )


def feature_table(
    patients: DataFrame, observations: DataFrame, labs: Sequence[str] = FEATURE_LABS
) -> tuple[DataFrame, list[str]]:
    """Features of every patient of ``patients`` with a valued lab result."""
    labs_df = lab_features(observations, labs)
    feats = demographic_features(patients).join(labs_df, "patient_id", "inner")
    names = [c for c in feats.columns if c != "patient_id"]
    return feats, names


def fitted_scores(labelled: DataFrame, names: Sequence[str], reg_param: float) -> DataFrame:
    """Probability of label 1 for every row, learned from the rows that aren't held out.

    Features without a value among the training patients are left out; without any, each score is 0.5.
    """
    train = labelled.where(~held_out(F.col("patient_id")))
    known = train.agg(*[F.count(n).alias(n) for n in names]).first()
    names = [n for n in names if known[n]]
    if not names:
        return labelled.select("patient_id", F.lit(0.5).alias("score"))
    imputed = [f"{n}_f" for n in names]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=names, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(labelled)
    return scored.select(
        "patient_id", F.round(vector_to_array("probability")[1], 6).alias("score")
    )


def diabetes_risk_scores(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    labs: Sequence[str] = FEATURE_LABS,
    reg_param: float = 0.01,
) -> DataFrame:
    """Probability of diabetes cohort membership for each patient with labs.

    Scores have six decimals, so they don't depend on how the rows are partitioned.
    """
    feats, names = feature_table(patients, observations, labs)
    members = diabetes_cohort(conditions).where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.lit(1.0).alias("_m")
    )
    # One row per patient; stored once in the checkpoint folder so that the
    # many passes of fitting read it instead of re-aggregating observations.
    labelled = checkpointed(
        feats.join(members, "patient_id", "left")
        .withColumn("label", F.coalesce(F.col("_m"), F.lit(0.0)))
        .drop("_m")
    )
    return fitted_scores(labelled, names, reg_param)


def earlier_records(target_year: str, conditions: DataFrame, encounters: DataFrame, observations: DataFrame) -> list[DataFrame]:
    """Per patient, how much each table recorded before ``target_year``; recent years and emergencies also on their own."""

    def before(table: DataFrame, date: str) -> DataFrame:
        return table.where(F.col("patient_id").isNotNull() & (F.col(date) != "") & (F.col(date) < target_year)).groupBy("patient_id")

    def amount(condition: Column) -> Column:
        return F.log1p(F.count_if(condition))

    emergency = F.col("encounter_class") == "emergency"
    recent = {n: F.col("encounter_start") >= str(int(target_year) - n) for n in (1, 3)}
    visits = {"visits": F.lit(True), "emergencies": emergency, "inpatient": F.col("encounter_class") == "inpatient"}
    visits |= {f"visits_{n}": since for n, since in recent.items()} | {f"emergencies_{n}": since & emergency for n, since in recent.items()}
    return [
        before(encounters, "encounter_start").agg(*[amount(c).alias(name) for name, c in visits.items()]),
        before(conditions, "onset_date").agg(F.log1p(F.count_distinct("condition_display")).alias("conditions")),
        before(observations, "effective_date").agg(amount(F.lit(True)).alias("results"), amount(F.col("effective_date") >= str(int(target_year) - 1)).alias("results_1")),
    ]


def emergency_risk_scores(
    patients: DataFrame, conditions: DataFrame, encounters: DataFrame, observations: DataFrame,
    target_year: str = "2024", reg_param: float = 0.01,
) -> DataFrame:
    """Probability of an emergency visit in ``target_year`` for every patient, from earlier records alone.

    Records from ``target_year`` on serve only as labels.  A patient without earlier records is scored by age and gender.
    """
    feats = demographic_features(patients)
    for counts in earlier_records(target_year, conditions, encounters, observations):
        feats = feats.join(counts, "patient_id", "left").fillna(0.0, [c for c in counts.columns if c != "patient_id"])
    names = [c for c in feats.columns if c != "patient_id"]
    visit = (F.col("encounter_class") == "emergency") & F.col("encounter_start").startswith(target_year)
    visited = encounters.where(visit & F.col("patient_id").isNotNull()).select("patient_id", F.lit(1.0).alias("label")).distinct()
    labelled = checkpointed(feats.join(visited, "patient_id", "left").fillna(0.0, ["label"]))
    return fitted_scores(labelled, names, reg_param)
