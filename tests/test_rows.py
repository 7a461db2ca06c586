"""Row operators and export readers on small inputs built in the test, checked by brute force."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from rivulet.operators import rows as R
from rivulet.sources import exports as X


def _t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_most_recent_global_and_per_group(spark):
    data = [("a", 1, _t(3)), ("a", 2, _t(5)), ("a", 3, _t(5)), ("b", 4, _t(1)), ("b", 5, None), ("c", 6, _t(9))]
    df = spark.createDataFrame(data, "g string, id int, at timestamp")
    top = R.most_recent(df, [F.desc_nulls_last("at"), F.desc("id")], 3).collect()
    assert [r.id for r in top] == [6, 3, 2]
    per = R.most_recent(df, [F.desc_nulls_last("at"), F.desc("id")], 2, partition_by=["g"])
    got = sorted((r.g, r.rank, r.id) for r in per.collect())
    assert got == [("a", 1, 3), ("a", 2, 2), ("b", 1, 4), ("b", 2, 5), ("c", 1, 6)]


def test_children_of_newest_counts_each_parent_once(spark):
    parents = spark.createDataFrame(
        [("s1", _t(1)), ("s1", _t(8)), ("s2", _t(5)), ("s3", _t(5)), ("s4", None)], "sid string, modified timestamp")
    children = spark.createDataFrame(
        [("s1", "r1"), ("s2", "r2"), ("s3", "r3"), ("s3", "r4"), ("s4", "r5"), ("s9", "r6")], "sid string, rid string")
    got = sorted(r.rid for r in R.children_of_newest(parents, children, ["sid"], "modified", n=2).collect())
    # newest: s1 (day 8), then the tie at day 5 goes to the greater key s3
    assert got == ["r1", "r3", "r4"]


def test_union_sources_tags_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, 3.5)], "id int, score double")
    got = sorted(R.union_sources({"a": a, "b": b}).collect(), key=lambda r: r.id)
    assert [(r.origin, r.id, r.name, r.score) for r in got] == [("a", 1, "x", None), ("b", 2, None, 3.5)]


def test_drop_identical_rows_compares_maps_by_entries(spark):
    rows = [(1, {"a": "1", "b": "2"}), (1, {"b": "2", "a": "1"}), (1, {"a": "1"}), (1, None), (1, None),
            (None, {"a": "1"}), (None, {"a": "1"})]
    df = spark.createDataFrame(rows, "id int, attrs map<string,string>")
    got = R.drop_identical_rows(df)
    assert got.columns == ["id", "attrs"]
    expected = {(i, tuple(sorted(m.items())) if m is not None else None) for i, m in rows}
    assert {(r.id, tuple(sorted(r.attrs.items())) if r.attrs is not None else None) for r in got.collect()} \
        == expected
    assert got.count() == len(expected)


def test_drop_identical_rows_plain(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, None), (2, None)], "id int, v string")
    assert sorted(R.drop_identical_rows(df).collect(), key=str) == sorted(
        {tuple(r) for r in df.collect()}, key=str)


def test_embedded_dimension_first_seen_wins(spark):
    rows = [(1, _t(2), [{"id": "o1", "title": "late"}]),
            (2, _t(1), [{"id": "o1", "title": "early"}, {"id": "o2", "title": "two"}]),
            (3, _t(3), [{"id": None, "title": "no id"}]),
            (4, _t(4), None)]
    df = spark.createDataFrame(rows, "pk int, seen timestamp, orgs array<struct<id:string,title:string>>")
    got = sorted((r.id, r.title) for r in R.embedded_dimension(df, "orgs", "id", ["seen", "pk"]).collect())
    assert got == [("o1", "early"), ("o2", "two")]
    single = spark.createDataFrame([(1, {"id": "g", "title": "x"}), (0, {"id": "g", "title": "y"})],
                                   "pk int, org struct<id:string,title:string>")
    assert [(r.id, r.title) for r in R.embedded_dimension(single, "org", "id", ["pk"]).collect()] == [("g", "y")]


def test_facet_counts_counts_records_once(spark):
    df = spark.createDataFrame([(1, ["t1", "t2", "t1"]), (2, ["t1"]), (3, []), (4, None), (5, [None])],
                               "id int, tags array<string>")
    got = dict((r.value, r.records) for r in R.facet_counts(df, "tags", "id").collect())
    assert got == {"t1": 2, "t2": 1}


def test_attach_details_keeps_every_row(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    det = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (3, "other", 1)], "k int, text string, v int")
    got = sorted(((r.k, r.text) for r in R.attach_details(df, det, ["k"], order=["v"]).collect()), key=str)
    assert got == sorted([(1, "new"), (2, None), (None, None)], key=str)


def test_flatten_paths_and_lineage(spark):
    df = spark.createDataFrame([(1, {"login": "x", "id": 7}), (2, None)], "n int, author struct<login:string,id:int>")
    out = R.stamp_lineage(R.flatten_paths(df, {"author_login": "author.login"}, keep=["n"]), {"source": "s"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", "s"), (2, None, "s")]


def test_read_csv_export_normalises_headers(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-csv-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(X.BOM + 'Event Time,Media Source,Count\n2024-01-01,"multi\nline",3\n2024-01-02,,x\n')
    df = X.read_csv_export(spark, folder)
    assert df.columns == ["event_time", "media_source", "count"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("2024-01-01", "multi\nline", "3"), ("2024-01-02", None, "x")]
    typed = X.read_csv_export(spark, folder, "event_time date, count int, missing string")
    assert sorted(tuple(r) for r in typed.collect()) == [(dt.date(2024, 1, 1), 3, None), (dt.date(2024, 1, 2), None, None)]


def test_read_jsonl_export_splits_good_and_bad(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-jsonl-")
    with open(os.path.join(folder, "a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write('{"event": "a"}\n\n   \n{"event": \n[1, 2]\n{"event": "b", "n": 1}\n')
    good, bad = X.read_jsonl_export(spark, folder)
    assert sorted(r.e for r in good.select(F.try_variant_get("record", "$.event", "string").alias("e")).collect()) \
        == ["a", "b"]
    assert sorted(r.line for r in bad.collect()) == ['[1, 2]', '{"event": ']


def test_unnest_pages_envelopes(spark):
    bodies = [("p1", json.dumps({"entry": [{"resource": {"id": "1"}}, {"resource": {"id": "2"}}]})),
              ("p2", json.dumps({"d": {"results": [{"id": "3"}]}})),
              ("p3", "not json"), ("p4", None), ("p5", json.dumps({"entry": []}))]
    pages = spark.createDataFrame(bodies, "page_id string, body string")
    fhir = X.unnest_pages(pages, "body", ["entry"], ["resource"], position="pos")
    got = sorted((r.page_id, r.pos, r.id) for r in fhir.select(
        "page_id", "pos", F.try_variant_get("record", "$.id", "string").alias("id")).collect())
    assert got == [("p1", 0, "1"), ("p1", 1, "2")]
    odata = X.unnest_pages(pages, "body", ["d", "results"])
    assert [r.id for r in odata.select(F.try_variant_get("record", "$.id", "string").alias("id")).collect()] == ["3"]


def test_enrich_coalesce_fills_only_nulls(spark):
    from rivulet.operators.relate import enrich_coalesce

    base = spark.createDataFrame([(1, None, "b1"), (2, "keep", None), (3, None, None)], "k int, a string, b string")
    extra = spark.createDataFrame([(1, "x1", "y1"), (2, "x2", "y2")], "k int, a string, b string")
    got = sorted(tuple(r) for r in enrich_coalesce(base, extra, ["k"], ["a", "b"]).collect())
    assert got == [(1, "x1", "b1"), (2, "keep", "y2"), (3, None, None)]


def test_inherit_from_parent_fills_null_and_empty(spark):
    from rivulet.operators.relate import inherit_from_parent

    child = spark.createDataFrame([("i1", "s1", ""), ("i2", "s1", "own"), ("i3", "s9", None), ("i4", None, None)],
                                  "id string, sid string, date string")
    parent = spark.createDataFrame([("s1", "p-date")], "sid string, parent_date string")
    out = inherit_from_parent(child, parent, ["sid"], {"date": "parent_date"})
    assert sorted((r.id, r.date) for r in out.collect()) == [("i1", "p-date"), ("i2", "own"), ("i3", None),
                                                              ("i4", None)]


def test_explode_children_carries_parent_and_position(spark):
    from rivulet.operators.reshape import explode_children

    df = spark.createDataFrame([("p1", "c", ["a", "b"]), ("p2", "d", []), ("p3", "e", None)],
                               "pid string, cursor string, kids array<string>")
    got = sorted(tuple(r) for r in explode_children(df, F.col("kids"), ["pid", "cursor"]).collect())
    assert got == [("p1", "c", 0, "a"), ("p1", "c", 1, "b")]


def test_flatten_hierarchy_deep_chain_and_repeated_ids(spark):
    from rivulet.operators.relate import flatten_hierarchy

    # made-up chain, plus a repeated id that would loop
    chain = [("n0", None, "n0")] + [(f"n{i}", f"n{i - 1}", f"n{i}") for i in range(1, 20)]
    df = spark.createDataFrame(chain, "id string, parent string, name string")
    got = {r.id: (r.depth, r.path) for r in flatten_hierarchy(df, "id", "parent", "name").collect()}
    assert got["n19"] == (19, "/" + "/".join(f"n{i}" for i in range(20)))
    assert len(got) == 20
    looped = spark.createDataFrame([("r", "", "r"), ("a", "r", "a"), ("b", "a", "b"), ("a", "b", "a2")],
                                   "id string, parent string, name string")
    rows = flatten_hierarchy(looped, "id", "parent", "name").collect()
    assert max(r.depth for r in rows) <= 4
    assert {(r.id, r.depth) for r in rows if r.depth <= 2} == {("r", 0), ("a", 1), ("b", 2)}
