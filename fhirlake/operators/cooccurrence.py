"""Comorbidity: for each pair of conditions, the patients who have both.

Repeated conditions fold first, so a patient meets only their own distinct
conditions in the join, however many rows they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def condition_cooccurrence(conditions: DataFrame) -> DataFrame:
    """Patients having both conditions, for every pair of distinct displays."""
    held = (
        conditions.where(F.col("patient_id").isNotNull() & F.col("condition_display").isNotNull())
        .select("patient_id", "condition_display")
        .distinct()
    )
    first = held.withColumnRenamed("condition_display", "display_a")
    second = held.withColumnRenamed("condition_display", "display_b")
    pairs = first.join(second, "patient_id").where("display_a < display_b")
    return pairs.groupBy("display_a", "display_b").agg(F.count(F.lit(1)).alias("n_patients"))
