"""The batch job in stages that are recorded as they finish, so that a new run goes on where one broke off.

Each stage writes to a folder of its own run.  Its record, written last, says which input
it belongs to, where its output lies and how many rows that has.  A run repeats only
stages without such a record, and reads only output that has one.  Another input has
another fingerprint, and so starts from the beginning.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.plans import jobs
from fhirlake.sources import warehouse
from fhirlake.sources.schemas import FLAT_TABLES
from fhirlake.sources.tables import list_folder, make_folder, path_exists, read_tables, table_path, union_all

RECORD = "stage string, output_name string, n_rows long, run_no int, folder string"


def fingerprint(df: DataFrame) -> str:
    """The same for equal rows in any order, repeated rows counted; each task adds up its own."""
    row = F.xxhash64(*df.columns)
    sums = df.agg(F.count("*"), F.sum(F.shiftright(row, 32)), F.sum(row.bitwiseAND(2**32 - 1)), F.bit_xor(F.xxhash64(F.lit(1), *df.columns))).first()
    return "-".join(str(x or 0) for x in sums).replace("--", "-m")


def counted(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """output_name and n_rows of each output."""
    return union_all(df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("output_name"), "n_rows") for name, df in outputs.items())


def flatten(spark: SparkSession, bundles: DataFrame, folder: str, done: Mapping[str, str], database: str | None) -> DataFrame:
    """The four flat tables, and the lines that gave no rows."""
    return jobs.ingest_bundles(bundles, folder, f"{folder}/quarantine").select(F.col("table_name").alias("output_name"), "n_rows")


def quality(spark: SparkSession, bundles: DataFrame, folder: str, done: Mapping[str, str], database: str | None) -> DataFrame:
    """The quality report with its JSON document."""
    report, _ = jobs.quality_report(spark, done["flatten"], f"{folder}/report", date.today().isoformat())
    return counted({"dq_report": report})


def load(spark: SparkSession, bundles: DataFrame, folder: str, done: Mapping[str, str], database: str | None) -> DataFrame:
    """The catalog tables, which are the files that the first stage wrote, and the views over them."""
    warehouse.point_tables(spark, {t: table_path(done["flatten"], t) for t in FLAT_TABLES}, database)
    return counted(warehouse.create_views(spark, database))


def analyse(spark: SparkSession, bundles: DataFrame, folder: str, done: Mapping[str, str], database: str | None) -> DataFrame:
    """The standard analyses."""
    return jobs.run_analyses(read_tables(spark, done["flatten"]), folder).withColumnRenamed("analysis", "output_name")


Stage = Callable[[SparkSession, DataFrame, str, Mapping[str, str], "str | None"], DataFrame]
STAGES: Mapping[str, Stage] = {"flatten": flatten, "quality": quality, "load": load, "analyse": analyse}


def finished(spark: SparkSession, records: str) -> DataFrame:
    """The records of all finished stages of one input; of a stage that finished twice, the first."""
    folders = [f for f in (list_folder(spark, records) if path_exists(spark, records) else []) if path_exists(spark, f"{f}/_SUCCESS")]
    return spark.read.schema(RECORD).parquet(*folders) if folders else spark.createDataFrame([], RECORD)


def run(spark: SparkSession, bundles: DataFrame, root: str, database: str | None = None, stages: Mapping[str, Stage] = STAGES) -> DataFrame:
    """Run what isn't finished yet for these bundle lines; returns stage, output_name, n_rows and run_no of every output.

    ``run_no`` is the run, counted under ``root``, that finished the stage.  One run at a time.
    """
    root = root.rstrip("/")
    begun = f"{root}/runs"
    run_no = 1 + (len(list_folder(spark, begun)) if path_exists(spark, begun) else 0)
    make_folder(spark, f"{begun}/{run_no}")
    records = f"{root}/finished/{fingerprint(bundles)}"
    done = {r.stage: r.folder for r in finished(spark, records).select("stage", "folder").distinct().collect()}
    for name, stage in stages.items():
        if name not in done:
            folder = f"{root}/output/{name}-{uuid.uuid4().hex[:12]}"
            outputs = stage(spark, bundles, folder, done, database)
            record = outputs.select(F.lit(name).alias("stage"), "output_name", "n_rows", F.lit(run_no).alias("run_no"), F.lit(folder).alias("folder"))
            record.coalesce(1).write.parquet(f"{records}/{name}-{uuid.uuid4().hex[:12]}")
            done[name] = folder
    return finished(spark, records).select("stage", "output_name", "n_rows", "run_no")
