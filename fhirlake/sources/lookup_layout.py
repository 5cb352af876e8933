"""Lab results stored once for three kinds of lookup: by patient, by encounter and by lab code.

Each of the three columns is cut into ranges that hold about as many different values
each, and every combination of ranges gets files of its own.  A value then lies within the
smallest and largest value of only one range's files, a small share of all, and Parquet's
statistics let Spark skip the others.  Where many rows fall into one combination, they
are spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.sources.tables import union_all
from fhirlake.sources.warehouse import qualified

LOOKUPS = ("patient_id", "encounter_id", "loinc_code")
FEWEST_RANGES = 4
FILE_ROWS = 4_000_000
LARGEST_SHARE = 0.02
"""Share of all rows that one file may hold, however small the table is."""
SAMPLED = 10_000
"""About as many different values of a column reach the driver to find its ranges."""


def range_starts(rows: DataFrame, column: str, ranges: int) -> list[str]:
    """The values at which the second and later ranges begin; each range has about as many different values."""
    values = rows.where(F.col(column).isNotNull()).select(column).distinct()
    step = max(1, values.count() // SAMPLED)
    found = sorted(r[0] for r in values.where(F.pmod(F.xxhash64(column), F.lit(step)) == 0).collect())
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)} - set(found[:1])) if found else []


def range_of(column: str, starts: list[str], ranges: int) -> Column:
    """The number of a value's range; rows without a value have no place of their own and spread over all ranges."""
    number = sum((F.col(column) >= s).cast("int") for s in starts) if starts else F.lit(0)
    return F.coalesce(number, F.pmod(F.xxhash64("observation_id", "effective_date", "value"), F.lit(ranges)).cast("int"))


def store_for_lookups(spark: SparkSession, observations: DataFrame, location: str, database: str | None = None, file_rows: int = FILE_ROWS) -> str:
    """Write all rows unchanged to ``location`` as catalog table ``observations_by_value``; returns its name.

    The table has one column more, ``cell``, that names the ranges and the part that a file belongs to.
    """
    total = observations.count()
    largest = max(1, min(file_rows, int(total * LARGEST_SHARE)))
    ranges = max(FEWEST_RANGES, round((total / file_rows) ** (1 / 3)))
    numbers = [range_of(c, range_starts(observations, c, ranges), ranges) for c in LOOKUPS]
    placed = observations.withColumn("_ranges", F.concat_ws("-", *numbers))
    parts = placed.groupBy("_ranges").agg(F.ceil(F.count("*") / largest).alias("_parts"))
    part = F.pmod(F.xxhash64(*observations.columns), F.col("_parts"))
    cells = placed.join(F.broadcast(parts), "_ranges").withColumn("cell", F.concat_ws("-", "_ranges", part)).drop("_ranges", "_parts")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = qualified(database, "observations_by_value", spark)
    ordered = cells.repartition("cell").sortWithinPartitions("cell", "patient_id")
    ordered.write.mode("overwrite").partitionBy("cell").option("path", location).format("parquet").saveAsTable(name)
    return name


def lookup_costs(stored: DataFrame) -> DataFrame:
    """Per lookup column its different values and the mean share of files that a lookup of one must read."""
    edges = [f(c).alias(f"{name}_{c}") for c in LOOKUPS for name, f in (("least", F.min), ("most", F.max))]
    files = stored.groupBy(F.col("_metadata.file_path").alias("file"), "cell").agg(F.count("*").alias("rows"), *edges)
    size = files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"), F.count("*").alias("n_files"))
    found = []
    for i, c in enumerate(LOOKUPS):
        own = F.split("cell", "-")[i].alias("range")
        # Ranges don't overlap, so a value meets only the files of the ranges in which it occurs.
        values = stored.where(F.col(c).isNotNull()).select(F.col(c).alias("value"), own).distinct()
        spans = files.select(own, F.col(f"least_{c}").alias("least"), F.col(f"most_{c}").alias("most"))
        reads = values.join(spans, "range").where("value between least and most").agg(F.count("*").alias("reads"))
        n_values = values.agg(F.count("*").alias("n_values"))
        pct = F.when(F.col("n_values") > 0, 100.0 * F.col("reads") / F.col("n_values") / F.col("n_files"))
        found.append(size.join(reads).join(n_values).select(F.lit(c).alias("lookup_column"), "n_rows", "n_values", "n_files", pct.alias("mean_files_pct")))
    return union_all(found)
