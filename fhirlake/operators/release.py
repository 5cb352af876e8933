"""The four tables without direct identifiers, for research.

Ids become keyed pseudonyms (HMAC-SHA-256), the same in all tables, so links survive.
Dates become years, very old patients share one birth year, and postal codes become areas.
The key's two blocks stand in Spark's plan: keep event logs of a release as secret as the key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirlake.sources.schemas import FLAT_SCHEMAS, FLAT_TABLES, conform

OLDEST = 90
"""Age from which birth years are no longer told apart."""
SPARSE_AREAS = ("036", "059", "063", "102", "203", "556", "692", "790", "821", "823", "830", "831", "878", "879", "884", "890", "893")
"""Three-digit postal areas with too few people to be named."""
YEARS = {"birth_date": "birth_year", "onset_date": "onset_year", "encounter_start": "start_year", "effective_date": "effective_year"}


def pseudonym(id_: Column, secret: str) -> Column:
    """HMAC-SHA-256 of an id in hex; null stays null."""
    key = secret.encode()
    if not key or len(key) > 64:
        raise ValueError("the secret must have 1 to 64 bytes")
    inner, outer = (bytes(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(F.concat(F.lit(inner), id_.cast("binary")), 256))), 256)


def year(date: Column) -> Column:
    """The first four characters if they are digits, else null."""
    return F.regexp_extract(F.when(date.rlike("^[0-9]{4}"), date), "^[0-9]{4}", 0)


def postal_area(code: Column) -> Column:
    """The first three characters if they are digits, ``000`` for sparse areas, else null."""
    area = F.regexp_extract(F.when(code.rlike(r"^\s*[0-9]{3}"), code), r"^\s*([0-9]{3})", 1)
    return F.when(area.isin(*SPARSE_AREAS), "000").otherwise(area)


def deidentified(tables: Mapping[str, DataFrame], secret: str, release_year: int) -> dict[str, DataFrame]:
    """The four tables with ids, dates and postal codes replaced; all other columns and all rows stay."""

    def released(column: str) -> Column:
        value = F.col(column)
        if column.endswith("_id"):
            return pseudonym(value, secret).alias(column.removesuffix("_id") + "_key")
        if column == "birth_date":
            return F.when(year(value).cast("int") <= release_year - OLDEST, f"{OLDEST}+").otherwise(year(value)).alias("birth_year")
        if column in YEARS:
            return year(value).alias(YEARS[column])
        return postal_area(value).alias("postal_area") if column == "postal_code" else value

    return {t: conform(tables[t], FLAT_SCHEMAS[t]).select(*[released(f.name) for f in FLAT_SCHEMAS[t].fields]) for t in FLAT_TABLES}


def released_patients(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every released patient row with the numbers of released conditions, encounters and lab results under its key."""
    found = tables["patients"]
    for table in FLAT_TABLES[1:]:
        counts = tables[table].groupBy("patient_key").agg(F.count("*").alias(f"n_{table}"))
        found = found.join(counts, "patient_key", "left").withColumn(f"n_{table}", F.coalesce(f"n_{table}", F.lit(0).cast("long")))
    return found.select("patient_key", "gender", "race", "birth_year", "postal_area", *[f"n_{t}" for t in FLAT_TABLES[1:]])
