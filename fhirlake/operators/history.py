"""Every version of a patient's record, with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fhirlake.operators.bundles import newest, patient_records
from fhirlake.operators.views import DEMOGRAPHICS, dedupe_patients


def patient_versions(patients: DataFrame, bundles: DataFrame) -> DataFrame:
    """One row per version: the patient columns, valid_from, valid_to and is_current.

    An id's stored record comes first, valid since ever (null).  Each record of a batch holds from
    its arrival; of several that arrive at once, the last counts.  A record equal to the one before
    it makes no new version, but a return to older content does.
    """
    stored = dedupe_patients(patients).drop("n_source_rows").withColumn("valid_from", F.lit(None).cast("timestamp"))
    arrived = newest(patient_records(bundles), "patients", "received_at").withColumnRenamed("received_at", "valid_from")
    order = Window.partitionBy("patient_id").orderBy(F.col("valid_from").asc_nulls_first())
    content = F.struct(*DEMOGRAPHICS)
    records = stored.unionByName(arrived).withColumn("before", F.lag(content).over(order))
    versions = records.where(F.col("before").isNull() | ~F.equal_null("before", content))
    valid_to = F.lead("valid_from").over(order)
    return versions.select("patient_id", *DEMOGRAPHICS, "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def patients_at(versions: DataFrame, moment: str) -> DataFrame:
    """The patients table as it was at ``moment``, from their versions."""
    at = F.lit(moment).cast("timestamp")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(held).select("patient_id", *DEMOGRAPHICS)
