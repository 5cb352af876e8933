"""Diabetic patients paired with comparable non-diabetic ones.

A control has the patient's gender and race and was born at most some years earlier or later.
How many patients of one birth year get controls of another is decided from counts alone, in
order of birth year: each patient takes the earliest-born control that is still free, which
pairs as many patients as any assignment can.  Patients and controls then find each other by
their number within a birth year, so no patient is ever compared with all possible controls.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fhirlake.operators.views import cohort_flag, dedupe_patients, diabetes_cohort

SLICES = 1024
"""Parts in which the people of one birth year are numbered."""
CELL = ["gender", "race", "birth_year", "is_diabetic"]
SHARES = "gender string, race string, case_year int, control_year int, first_case long, first_control long, n long"


def share_controls(years: pd.DataFrame, max_years: int) -> pd.DataFrame:
    """How many cases of each birth year take controls of which year, for one gender and race.

    ``years`` holds ``birth_year``, ``n_cases`` and ``n_controls``, one row per year.
    """
    years = years.sort_values("birth_year")
    born, controls = years["birth_year"].tolist(), years["n_controls"].tolist()
    shares, at, used = [], 0, 0
    for year, n_cases in zip(born, years["n_cases"].tolist()):
        served = 0
        while served < n_cases and at < len(born) and born[at] <= year + max_years:
            n = min(n_cases - served, controls[at] - used) if born[at] >= year - max_years else 0
            if n == 0:
                at, used = at + 1, 0
                continue
            shares.append((year, born[at], served, used, n))
            served, used = served + n, used + n
    return pd.DataFrame(shares, columns=["case_year", "control_year", "first_case", "first_control", "n"])


def _numbered(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``people`` with their ``number`` (from 0) within a cell, and the size of each cell."""
    sliced = people.withColumn("slice", F.pmod(F.xxhash64("patient_id"), F.lit(SLICES)))
    sizes = sliced.groupBy(*CELL, "slice").agg(F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.partitionBy(*CELL).orderBy("slice")) - F.col("size")
    place = F.row_number().over(Window.partitionBy(*CELL, "slice").orderBy("patient_id"))
    numbered = sliced.withColumn("place", place).join(sizes.withColumn("earlier", earlier), [*CELL, "slice"])
    return numbered.withColumn("number", F.col("earlier") + F.col("place") - 1), sizes


def matched_diabetes_controls(patients: DataFrame, conditions: DataFrame, encounters: DataFrame, max_years: int = 2) -> DataFrame:
    """One row per diabetic patient with a control, if one was left, and both patients' numbers of encounters.

    Each control serves one patient.  Patients without gender, race or birth year get none.
    """
    visits = encounters.where("patient_id is not null").groupBy("patient_id").agg(F.count_distinct("encounter_id").alias("visits"))
    year = F.when(F.col("birth_date").rlike("^[0-9]{4}"), F.substring("birth_date", 1, 4).cast("int"))
    people = cohort_flag(dedupe_patients(patients).where("patient_id is not null"), diabetes_cohort(conditions)).join(visits, "patient_id", "left")
    people = people.select("patient_id", "gender", "race", year.alias("birth_year"), "is_diabetic", F.coalesce("visits", F.lit(0)).cast("long").alias("visits"))

    numbered, sizes = _numbered(people.where("gender is not null and race is not null and birth_year is not null"))
    years = sizes.groupBy("gender", "race", "birth_year").agg(
        F.sum(F.when(F.col("is_diabetic") == 1, F.col("size")).otherwise(0)).alias("n_cases"),
        F.sum(F.when(F.col("is_diabetic") == 0, F.col("size")).otherwise(0)).alias("n_controls"),
    )

    def share(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return share_controls(group, max_years).assign(gender=key[0], race=key[1])[[c.split()[0] for c in SHARES.split(", ")]]

    shares = years.groupBy("gender", "race").applyInPandas(share, SHARES)

    def placed(is_diabetic: int, side: str) -> DataFrame:
        """People of one side who are in a pair, with the pair's place among those of the two birth years."""
        found = numbered.where(F.col("is_diabetic") == is_diabetic).withColumnRenamed("birth_year", f"{side}_year")
        place = F.col("number") - F.col(f"first_{side}")
        return found.join(shares, ["gender", "race", f"{side}_year"]).where((place >= 0) & (place < F.col("n"))).withColumn("pair", place)

    pair = ["gender", "race", "case_year", "control_year", "pair"]
    controls = placed(0, "control").select(*pair, F.col("patient_id").alias("control_id"), F.col("visits").alias("control_encounter_count"))
    pairs = placed(1, "case").select(*pair, "patient_id").join(controls, pair).select("patient_id", "control_id", "control_encounter_count")
    cases = people.where("is_diabetic = 1").select("patient_id", F.col("visits").alias("encounter_count"))
    return cases.join(pairs, "patient_id", "left").select("patient_id", "control_id", "encounter_count", "control_encounter_count")
