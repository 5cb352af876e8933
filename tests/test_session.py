"""Session helpers: partition sizing, the shared work folder, UTC days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fhirlake.session import JOB_CONF, checkpointed, fresh_dir, sized_conf, work_dir
from fhirlake.streaming.jobs import utc_day


def test_sized_conf_scales_partitions():
    small = sized_conf(10 * 1024**2)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = sized_conf(100 * 1024**4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)


def test_work_dir_is_the_checkpoint_folder(spark):
    root = work_dir(spark)
    assert root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root)


def test_checkpointed_cuts_lineage(spark):
    df = spark.range(5).withColumn("y", F.col("id") * 2)
    out = checkpointed(df)
    assert sorted(r.y for r in out.collect()) == [0, 2, 4, 6, 8]
    assert "Range" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_utc_day_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 1, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_day(F.col("t"))).collect()[0][0] == "2025-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_job_settings_are_applied(spark):
    for key, value in JOB_CONF.items():
        assert spark.conf.get(key) == value
