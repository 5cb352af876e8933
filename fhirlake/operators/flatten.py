"""Flattening FHIR bundle lines into the four clinical tables.

Each bundle line is parsed once into a ``VARIANT`` with ``try_parse_json``
(invalid JSON gives null instead of failing the job), its ``entry`` array is
exploded with positions, and every field is read with ``try_variant_get`` by
path.  Reading by path means resource types the tables ignore can have any
shape (an object ``address`` on an Organization does not break a Patient
schema), a quoted number becomes a double, and a missing field is null.  All of
it is JVM-side expressions inside whole-stage code generation; no Python runs
per row.

Duplicate JSON keys keep their last value when the session sets
``spark.sql.variant.allowDuplicateKeys`` (see ``fhirlake.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirlake.functions import date_prefix, ref_id
from fhirlake.sources.schemas import FLAT_SCHEMAS

RESOURCE_TABLES = {
    "Patient": "patients",
    "Condition": "conditions",
    "Encounter": "encounters",
    "Observation": "observations",
}

RACE_URL_TERM = "race"


def get(v: Column | str, path: str, type_: str = "string") -> Column:
    """Null-tolerant typed read of a JSON path from a variant column."""
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, path, type_)


def allow_duplicate_keys(df: DataFrame) -> DataFrame:
    """Make JSON parsing keep the last value of a repeated key.

    Without this setting a line with a repeated key would not parse at all;
    it is read when the parse expression is planned, so it is set first.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_lines(bundles: DataFrame) -> DataFrame:
    """Bundle lines with their body parsed once into a variant ``doc``.

    ``doc`` is null for blank or malformed lines.
    """
    return allow_duplicate_keys(bundles).select(
        "line_id", "source_file", "received_at", F.try_parse_json("body").alias("doc")
    )


def entries(parsed: DataFrame) -> DataFrame:
    """One row per element of ``entry`` of each line that is a JSON object.

    An absent, null or empty ``entry`` gives no row; so do non-object lines.
    """
    return parsed.select(
        "line_id",
        "received_at",
        F.posexplode(get("doc", "$.entry", "array<variant>")).alias("entry_index", "entry"),
    ).select(
        "line_id",
        "received_at",
        F.col("entry_index").cast("int").alias("entry_index"),
        get("entry", "$.resource", "variant").alias("r"),
    ).withColumn("resource_type", get("r", "$.resourceType")).withColumn(
        "resource_id", get("r", "$.id")
    )


def explode_resources(bundles: DataFrame) -> DataFrame:
    """Line id, entry position, resource type and id of every bundle entry."""
    return entries(parse_lines(bundles)).select(
        "line_id", "entry_index", "resource_type", "resource_id"
    )


def _first_coding(r: str, field: str) -> Column:
    return get(r, f"$.{field}.coding[0]", "struct<code string, display string>")


def _race(r: str) -> Column:
    ext = get(r, "$.extension", "array<struct<url string, valueString string>>")
    hits = F.filter(ext, lambda e: F.coalesce(e["url"].contains(RACE_URL_TERM), F.lit(False)))
    return F.get(hits, 0)["valueString"]


def wide_rows(res: DataFrame) -> DataFrame:
    """Every flat column any resource type needs, from one variant read."""
    r = "r"
    code = _first_coding(r, "code")
    return res.select(
        "line_id",
        "received_at",
        "entry_index",
        "resource_type",
        F.col("resource_id").alias("id"),
        ref_id(get(r, "$.subject.reference")).alias("patient_ref"),
        ref_id(get(r, "$.encounter.reference")).alias("encounter_ref"),
        get(r, "$.gender").alias("gender"),
        get(r, "$.birthDate").alias("birth_date"),
        _race(r).alias("race"),
        get(r, "$.address[0].postalCode").alias("postal_code"),
        code["code"].alias("code"),
        code["display"].alias("display"),
        date_prefix(get(r, "$.onsetDateTime")).alias("onset_date"),
        _first_coding(r, "clinicalStatus")["code"].alias("clinical_status"),
        get(r, "$.class.code").alias("encounter_class"),
        date_prefix(get(r, "$.period.start")).alias("encounter_start"),
        get(r, "$.valueQuantity.value", "double").alias("value"),
        get(r, "$.valueQuantity.unit").alias("unit"),
        date_prefix(get(r, "$.effectiveDateTime")).alias("effective_date"),
        get(r, "$.status").alias("status"),
    )


def flatten_wide(bundles: DataFrame) -> DataFrame:
    """One row per Patient, Condition, Encounter or Observation entry.

    Columns are the union of the four tables' fields plus ``line_id``,
    ``received_at``, ``entry_index`` and ``resource_type``.  Persist this once
    and project it four times to parse every line only once.
    """
    res = entries(parse_lines(bundles)).where(F.col("resource_type").isin(*RESOURCE_TABLES))
    return wide_rows(res)


# How each flat column is taken from the wide rows.
_PROJECTIONS = {
    "patients": {
        "patient_id": "id",
        "gender": "gender",
        "birth_date": "birth_date",
        "race": "race",
        "postal_code": "postal_code",
    },
    "conditions": {
        "condition_id": "id",
        "patient_id": "patient_ref",
        "snomed_code": "code",
        "condition_display": "display",
        "onset_date": "onset_date",
        "clinical_status": "clinical_status",
    },
    "encounters": {
        "encounter_id": "id",
        "patient_id": "patient_ref",
        "encounter_class": "encounter_class",
        "encounter_start": "encounter_start",
        "status": "status",
    },
    "observations": {
        "observation_id": "id",
        "patient_id": "patient_ref",
        "encounter_id": "encounter_ref",
        "loinc_code": "code",
        "lab_display": "display",
        "value": "value",
        "unit": "unit",
        "effective_date": "effective_date",
        "status": "status",
    },
}

_TYPE_OF_TABLE = {t: rt for rt, t in RESOURCE_TABLES.items()}


def project_table(wide: DataFrame, table: str, *extra: str) -> DataFrame:
    """The rows of one flat table from wide rows, in the declared schema."""
    schema = FLAT_SCHEMAS[table]
    mapping = _PROJECTIONS[table]
    cols = [F.col(mapping[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
    return wide.where(F.col("resource_type") == _TYPE_OF_TABLE[table]).select(
        *extra, *cols
    )


def flatten_table(bundles: DataFrame, table: str) -> DataFrame:
    """One flat table straight from bundle lines."""
    return project_table(flatten_wide(bundles), table)


def flatten_patients(bundles: DataFrame) -> DataFrame:
    return flatten_table(bundles, "patients")


def flatten_conditions(bundles: DataFrame) -> DataFrame:
    return flatten_table(bundles, "conditions")


def flatten_encounters(bundles: DataFrame) -> DataFrame:
    return flatten_table(bundles, "encounters")


def flatten_observations(bundles: DataFrame) -> DataFrame:
    return flatten_table(bundles, "observations")


def flatten_all(wide: DataFrame) -> dict[str, DataFrame]:
    """The four flat tables projected from (ideally persisted) wide rows."""
    return {t: project_table(wide, t) for t in FLAT_SCHEMAS}
