"""Loading a folder of NDJSON files.  Files and lines are made up for the test."""

from __future__ import annotations

import json
import os

from test_flatten import clinic_visit

from fhirlake.plans import jobs
from fhirlake.sources.tables import read_tables


def test_every_file_and_line_is_accounted_for_however_files_are_split(spark, scratch):
    os.makedirs(f"{scratch}/in/more")
    visit = json.dumps(clinic_visit("p1"))
    files = {"a.ndjson": [visit, "", "{oops", visit], "more/b.ndjson": [visit] * 30 + ["[1]", visit, " "], "empty.ndjson": []}
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w") as f:
            f.writelines(line + "\n" for line in lines)

    results = []
    for n, size in enumerate(("128m", "2k")):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            account = jobs.ingest_folder(spark, f"{scratch}/in", f"{scratch}/out{n}").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        rejected = spark.read.parquet(f"{scratch}/out{n}/rejected.parquet").collect()
        tables = {t: sorted(map(repr, df.collect())) for t, df in read_tables(spark, f"{scratch}/out{n}").items()}
        results.append((sorted(map(repr, account)), sorted(map(repr, rejected)), tables))
        found = {r.source_file.rsplit("/", 1)[1]: tuple(r)[1:] for r in account}
        assert found == {"a.ndjson": (4, 2, 2, 4, 2, 6), "b.ndjson": (33, 2, 31, 62, 31, 93)}
        numbers = {(r.source_file.rsplit("/", 1)[1], r.line_number, r.reason, r.body) for r in rejected}
        assert numbers == {("a.ndjson", 2, "blank", ""), ("a.ndjson", 3, "malformed", "{oops"), ("b.ndjson", 31, "malformed", "[1]"), ("b.ndjson", 33, "blank", " ")}
    assert results[0] == results[1]
    assert len(results[0][2]["patients"]) == 33
