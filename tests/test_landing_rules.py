"""Rules for landed rows and exports, on small made-up rows: feeds, modes, partly bad payloads, odd CSV lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import sequence
from rivulet.operators.changes import snapshot_changes
from rivulet.plans import analytics, landing
from rivulet.sources.files import csv_cells

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LANDED = ("source_table string, feed string, record_key string, cursor_at timestamp, payload string, read_batch long, "
          "fetched_at timestamp")


def landed_rows(spark, folder, rows):
    df = spark.createDataFrame([(t, f, k, AT + dt.timedelta(hours=h), p, h, AT) for t, f, k, h, p in rows], LANDED)
    df.write.parquet(os.path.join(folder, "change_records.parquet"))
    return df


def test_events_of_every_feed_are_kept(spark, tmp_path):
    rows = [("events", "changes", "a", 1, "{}"), ("events", "deletes", "b", 2, "{}"), ("users", "deletes", "u", 3, "{}")]
    df = landed_rows(spark, str(tmp_path), rows)
    assert landing.events_appended(df).count() == 2
    assert landing.users_current(df).count() == 0
    assert landing.stream_landed_records(spark, str(tmp_path)).count() == 3


def test_a_bad_field_does_not_hide_the_row(spark, tmp_path):
    bad = '{"user_id": "u", "status": "active", "updated_at": "no time"}'
    landed_rows(spark, str(tmp_path), [("users", "changes", "u", 1, bad)])
    row = landing.scan_source_table(spark, str(tmp_path)).collect()[0]
    assert (row.user_id, row.status, row.updated_at) == ("u", "active", None)


def test_overrides_choose_the_mode(spark, tmp_path):
    df = landed_rows(spark, str(tmp_path), [("users", "changes", "u", h, f'{{"status": "s{h}"}}') for h in (1, 2)])
    for mode, name, n in ((None, "scd1", 1), ("SCD_TYPE_2", "scd2", 2), ("APPEND_ONLY", "append", 2)):
        report = landing.ingest_tables(df, str(tmp_path / name), {"users": landing.TableOverride(mode=mode)})
        found = {r.table_name: (r["mode"], r["rows"]) for r in report.collect()}
        assert found["users"] == (name, n)
    with pytest.raises(ValueError, match="unknown mode"):
        landing.ingest_tables(df, str(tmp_path / "x"), {"users": landing.TableOverride(mode="other")})


def test_syncing_all_tables_never_gathers_a_heavy_key(spark, tmp_path, monkeypatch, capsys):
    df = landed_rows(spark, str(tmp_path), [("metrics", "changes", "heavy" if h < 60 else f"m{h}", h, f'{{"name": "n{h // 2}"}}') for h in range(80)])
    write, plans = landing._write, []

    def explained(rows, path):
        rows.explain()
        plans.append(capsys.readouterr().out)
        return write(rows, path)

    monkeypatch.setattr(landing, "_write", explained)
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", 10)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = landing.ingest_tables(df, str(tmp_path / "targets")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {r.table_name: r["rows"] for r in report} == {"events": 0, "users": 0, "orders": 0, "metrics": 30 + 20}
    assert len(plans) == 4 and any("BroadcastHashJoin" in p for p in plans)
    assert not any(join in p for p in plans for join in ("SortMergeJoin", "ShuffledHashJoin"))


def test_csv_lines_of_any_shape(spark):
    long = ",".join(f'"a, {i}"' for i in range(20_000))
    lines = [long, '\ufeffx,"say ""hi"", you",,""', None]
    cells = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(csv_cells(F.col("line"))).collect()]
    assert cells == [[f"a, {i}" for i in range(20_000)], ["x", 'say "hi", you', None, ""], None]
    rows = [("f.csv", 1, "x,,z,x"), ("f.csv", 2, "1,2,3,4"), ("f.csv", 3, "5")]
    found = analytics.csv_records(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert {r.line_no: r.cells for r in found.collect()} == {2: {"x": "1", "z": "3"}, 3: {"x": "5", "z": None}}


def test_snapshots_compared_in_pairs(spark):
    rows = [(1, "a", 1), (1, "b", 1), (2, "a", 2), (3, "a", 2), (3, "b", 1)]
    found = snapshot_changes(spark.createDataFrame(rows, "no int, id string, v int"), ["id"], "no", ["v"]).collect()
    assert sorted((r.no, r.id, r.change) for r in found) == [(2, "a", "update"), (2, "b", "delete"), (3, "a", "unchanged"), (3, "b", "insert")]
