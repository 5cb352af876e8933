"""Streaming jobs over made-up landing files: restarts and replays add nothing twice.

The bundle lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from test_flatten import lines_df, clinic_visit, odd_lines

from fhirlake.operators import flatten as FL
from fhirlake.sources.schemas import PATIENTS
from fhirlake.streaming import jobs as S


def land(spark, landing, bodies, start):
    lines_df(spark, bodies, start=start).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_resumes_and_replays_idempotently(spark, scratch):
    landing, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    first = [clinic_visit("p1"), "", clinic_visit("p2")]
    second = odd_lines() + [clinic_visit("p1")]
    land(spark, landing, first, dt.datetime(2025, 1, 1))
    S.start_ingest(S.read_bundle_stream(spark, landing, 1), out, chk).awaitTermination()
    land(spark, landing, second, dt.datetime(2025, 1, 2))
    S.start_ingest(S.read_bundle_stream(spark, landing, 1), out, chk).awaitTermination()
    # replaying batch 0 (as after a crash mid-batch) overwrites its own output
    S.ingest_batch(lines_df(spark, first, start=dt.datetime(2025, 1, 1)), 0, out)
    batch = lines_df(spark, first + second)
    got = {r.table_name: r.n_rows for r in S.ingested_counts(spark, out).collect()}
    assert got == {
        "patients": FL.flatten_patients(batch).count(),
        "conditions": FL.flatten_conditions(batch).count(),
        "encounters": FL.flatten_encounters(batch).count(),
        "observations": FL.flatten_observations(batch).count(),
    }
    assert S.read_ingested(spark, out, "quarantine").count() == 1 + 7


def test_daily_counts_take_late_lines_into_their_day(spark, scratch):
    landing, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    b = clinic_visit("p1")
    late = json.loads(json.dumps(b))
    late["entry"][0]["resource"]["id"] = "next visit"
    land(spark, landing, [b], dt.datetime(2025, 1, 1))
    S.start_updates(S.daily_encounter_counts(S.read_bundle_stream(spark, landing)), out, chk).awaitTermination()
    land(spark, landing, [late], dt.datetime(2025, 3, 1))
    S.start_updates(S.daily_encounter_counts(S.read_bundle_stream(spark, landing)), out, chk).awaitTermination()
    got = {(r.encounter_day, r.encounter_class): r.n_encounters
           for r in S.current_values(spark, out, ["encounter_day", "encounter_class"]).collect()}
    assert got == {("2019-02-28", "wellness"): 2}


def test_superseded_patient_tables_are_dropped(spark, scratch):
    spark.sql(f"CREATE DATABASE dropped_test LOCATION '{scratch}/db'")
    S.store_patients(spark.createDataFrame([], PATIENTS), "dropped_test.patients")
    for day in range(1, 6):
        land(spark, f"{scratch}/in", [clinic_visit(f"p{day}")], dt.datetime(2025, 2, day))
    S.start_patient_upserts(S.read_bundle_stream(spark, f"{scratch}/in", 1), "dropped_test.patients", f"{scratch}/chk").awaitTermination()
    # The view, the starting table, which another run made, and the last two merges.
    assert spark.sql("SHOW TABLES IN dropped_test").count() == 4
    assert S.stored_patients(spark, "dropped_test.patients").count() == 5
