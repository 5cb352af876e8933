"""Reading and writing the flat table datasets.

A table set lives in one folder, one Parquet dataset per table named
``<table>.parquet`` (a single file or a directory of part files).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fhirlake.sources.schemas import FLAT_TABLES


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union of DataFrames with the same columns, matched by name."""
    parts = list(parts)
    if not parts:
        raise ValueError("nothing to union")
    return reduce(DataFrame.unionByName, parts)


def table_path(folder: str, name: str) -> str:
    """Location of one table dataset inside a table-set folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Spark's file system layer."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of the files and folders directly in a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return [str(status.getPath().toString()) for status in fs.listStatus(hpath)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, through Spark's file system layer."""
    fs, hpath = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table dataset of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = FLAT_TABLES
) -> dict[str, DataFrame]:
    """Every named table present in ``folder``, keyed by table name.

    Presence is checked through the Hadoop file system, so this works on any
    store Spark can read.  Raises ``FileNotFoundError`` when none is found.
    """
    found = {
        name: read_table(spark, folder, name)
        for name in names
        if path_exists(spark, table_path(folder, name))
    }
    if not found:
        raise FileNotFoundError(f"no table dataset found in {folder}")
    return found


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Overwrite one Parquet dataset per table; returns the paths written.

    The writes are independent jobs, submitted together from driver threads
    so that small tables do not wait for large ones to finish.
    """
    paths = {name: table_path(folder, name) for name in tables}
    if not tables:
        return paths
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        jobs = [
            pool.submit(df.write.mode("overwrite").parquet, paths[name])
            for name, df in tables.items()
        ]
        for job in jobs:
            job.result()
    return paths
