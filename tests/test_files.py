"""Archives, sheet grids, report pages and child fetches on inputs built in the test (all made up)."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from rivulet.operators import changes as CH
from rivulet.operators import reshape as RS
from rivulet.sources import files as FS


def _zip(members: dict[str, str]) -> bytearray:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return bytearray(buf.getvalue())


def test_zipped_export_reads_first_json_member(spark):
    rows = [("a.zip", _zip({"readme.txt": "x", "one.json": '{"responses": [{"id": 1}, {"id": 2}]}',
                            "two.json": '{"responses": [{"id": 9}]}'})),
            ("b.zip", bytearray(b"not a zip"))]
    out = FS.read_zipped_export(spark.createDataFrame(rows, "path string, content binary")).collect()
    good = sorted((r.position, r.record) for r in out if r.archive == "a.zip")
    assert good == [(0, '{"id":1}'), (1, '{"id":2}')]
    assert [r.error is not None for r in out if r.archive == "b.zip"] == [True]


def test_grid_pads_short_rows_and_sanitises_names(spark):
    lines = [("s", 1, "Device ID,,Media / Source"), ("s", 2, 'd1,"a, b",x'), ("s", 3, "d2")]
    df = FS.split_csv_lines(spark.createDataFrame(lines, "sheet string, row bigint, line string"), "line")
    out = sorted((r.row, r.column, r.value) for r in FS.grid_to_table(df, "sheet", "row", "cells").collect())
    assert out == [(2, "Device_ID", "d1"), (2, "Media_Source", "x"), (2, "_col1", "a, b"),
                   (3, "Device_ID", "d2"), (3, "Media_Source", ""), (3, "_col1", "")]


def test_report_rows_decoded_by_position(spark):
    body = ('{"rows": [{"dimensionValues": [{"value": "20240105"}, {"value": "FR"}],'
            ' "metricValues": [{"value": "12"}, {"value": "3.5"}]},'
            ' {"dimensionValues": [{"value": "bad"}], "metricValues": [{"value": ""}]}]}')
    pages = spark.createDataFrame([(1, body)], "page int, body string")
    out = FS.decode_report_rows(pages, "body", [("date", "date"), ("country", "string")],
                                [("events", "bigint"), ("revenue", "double")]).orderBy("row_no").collect()
    assert (str(out[0].date), out[0].country, out[0].events, out[0].revenue) == ("2024-01-05", "FR", 12, 3.5)
    assert (out[1].date, out[1].country, out[1].events, out[1].revenue) == (None, None, None, None)


def test_fetch_children_retries_throttling_and_reports_failures(spark):
    def fetch(parent):
        import os
        import tempfile

        if parent["p"] == "gone":
            raise PermissionError("forbidden")
        marker = os.path.join(tempfile.gettempdir(), f"rivulet-throttle-{parent['p']}-{os.getppid()}")
        if parent["p"] == "slow" and not os.path.exists(marker):
            open(marker, "w").close()
            raise FS.Throttled(0.01)
        for i in range(2):
            yield {"parent": parent["p"], "i": i}

    parents = spark.createDataFrame([("ok",), ("slow",), ("gone",)], "p string")
    out = FS.fetch_children(parents, ["p"], fetch, tasks=2, backoff=0.01).collect()
    assert sorted((r.p, r.position) for r in out if r.error is None) == [("ok", 0), ("ok", 1), ("slow", 0), ("slow", 1)]
    assert [r.p for r in out if r.error] == ["gone"]


def test_history_log_changes_and_thread_tombstones(spark):
    schema = "id string, added array<struct<message:struct<id:string,threadId:string>>>, " \
             "deleted array<struct<message:struct<id:string,threadId:string>>>"
    def m(i, t):
        return [{"message": {"id": i, "threadId": t}}]

    log = spark.createDataFrame([("10", m("m1", "t1"), []), ("11", m("m2", "t1"), []), ("12", [], m("m2", "t1")),
                                 ("13", [], m("m2", "t1")), ("14", m("m1", "t1"), [])], schema)
    msgs = sorted(tuple(r) for r in CH.history_to_changes(log, "id", "added", "deleted").collect())
    assert msgs == [("added", "m1", 10), ("added", "m2", 11), ("deleted", "m2", 12)]
    threads = sorted(tuple(r) for r in CH.history_to_changes(log, "id", "added", "deleted", "thread").collect())
    assert ("deleted", "t1", 12) in threads


def test_child_events_override_parent_fields(spark):
    schema = "audit string, at string, events array<struct<type:string,id:string,at:string,body:string>>"
    rows = [("a1", "2024-01-01", [("Comment", "c1", None, "hi"), ("Change", None, "x", "p"),
                                  ("Comment", "c2", "2024-01-02", "yo")])]
    out = RS.extract_child_events(spark.createDataFrame(rows, schema), "events", "Comment",
                                  {"audit": "audit", "at": "at"}, {"comment": "id", "at": "at", "body": "body"})
    assert sorted(tuple(r) for r in out.collect()) == [("a1", "2024-01-01", "c1", "hi"), ("a1", "2024-01-02", "c2", "yo")]


def test_csv_cells_many_columns_quotes_and_byte_order_mark(spark):
    # made-up export lines: two files with a byte-order mark, quoted commas, more than 64 cells
    wide = ",".join(f"h{i}" for i in range(100))
    lines = [("f1", 1, "\ufeffA B,C"), ("f1", 2, '"x,y",'), ("f2", 1, "\ufeffA B,C"), ("f2", 2, '1,"say ""hi"""'),
             ("f3", 1, wide), ("f3", 2, ",".join(str(i) for i in range(100)))]
    df = spark.createDataFrame(lines, "sheet string, row bigint, line string")
    cells = {(r.sheet, r.row): r.cells for r in FS.split_csv_lines(df, "line").collect()}
    assert cells[("f1", 1)] == ["A B", "C"] and cells[("f2", 1)] == ["A B", "C"]
    assert cells[("f1", 2)] == ["x,y", None]
    assert cells[("f2", 2)] == ["1", 'say "hi"']
    assert len(cells[("f3", 2)]) == 100 and cells[("f3", 2)][99] == "99"
    grid = FS.grid_to_table(FS.split_csv_lines(df, "line"), "sheet", "row", "cells")
    names = {(r.sheet, r.column) for r in grid.select("sheet", "column").distinct().collect()}
    assert {c for s, c in names if s in ("f1", "f2")} == {"A_B", "C"}
    assert len({c for s, c in names if s == "f3"}) == 100
