"""Change application on small change feeds built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import changes as CH
from rivulet.operators import sequence

SCHEMA = "k string, seq timestamp, v string, payload string"


def t(h: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


@pytest.fixture(params=[None, 2], ids=["whole-keys", "split-keys"])
def ranges(request, monkeypatch):
    """Run each test with whole keys and with keys split into tiny ranges (the skew path)."""
    if request.param:
        monkeypatch.setattr(sequence, "ROWS_PER_RANGE", request.param)
    return request.param


def test_latest_ties_and_nulls(spark):
    rows = [("a", t(1), "x", "p1"), ("a", t(2), None, "p2"), ("b", t(1), "y", "p1"), ("b", t(1), "z", "p9")]
    out = {r.k: r for r in CH.cdc_latest(spark.createDataFrame(rows, SCHEMA), ["k"], ["seq"], ["payload"]).collect()}
    assert out["a"].v is None  # an upsert replaces the whole row, nulls included
    assert out["b"].v == "z"  # tie on sequence: greater payload wins


def test_latest_with_deletes_rules(spark):
    ups = [("a", t(1), "x", "p"), ("b", t(1), "x", "p"), ("b", t(3), "y", "p"), ("c", t(2), "x", "p")]
    dels = [("a", t(1), None, "d"), ("b", t(2), None, "d"), ("c", t(1), None, "d")]
    up = spark.createDataFrame(ups, SCHEMA)
    de = spark.createDataFrame(dels, SCHEMA)
    out = {r.k: r.v for r in CH.cdc_latest_with_deletes(up, de, ["k"], ["seq"], ["payload"]).collect()}
    assert "a" not in out  # delete after upsert at an equal cursor
    assert out["b"] == "y"  # an upsert after a delete revives the key
    assert out["c"] == "x"  # a delete older than the last upsert has no effect
    state = CH.cdc_latest_with_deletes(up, de, ["k"], ["seq"], ["payload"], keep_tombstones=True)
    assert state.where(F.col("is_delete")).count() == 1


def _brute_history(events):
    """Reference walk of type 2 rules over (key, seq, is_delete, value)."""
    out = []
    by_key = {}
    for k, s, d, v in events:
        by_key.setdefault(k, {})
        prev = by_key[k].get(s)
        if prev is None or (d, v or "") > (prev[0], prev[1] or ""):
            by_key[k][s] = (d, v)
    for k, evs in by_key.items():
        open_v = None
        for s in sorted(evs):
            d, v = evs[s]
            if d:
                if open_v is not None:
                    out[-1] = out[-1][:3] + (s,)
                    open_v = None
            elif open_v is None or open_v[1] != v:
                if open_v is not None:
                    out[-1] = out[-1][:3] + (s,)
                out.append((k, v, s, None))
                open_v = (s, v)
    return sorted(out, key=repr)


def test_history_matches_reference_walk(spark, ranges):
    rnd = random.Random(7)
    events = []
    for i in range(300):
        k = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(8)}"
        events.append((k, t(rnd.randrange(60)), rnd.random() < 0.2, rnd.choice(["x", "y", None])))
    ups = spark.createDataFrame([(k, s, v, v or "") for k, s, d, v in events if not d], SCHEMA)
    dels = spark.createDataFrame([(k, s, None, "") for k, s, d, v in events if d], SCHEMA)
    hist = CH.cdc_history_with_deletes(ups, dels, ["k"], "seq", ["v"], ["payload"])
    got = sorted(((r.k, r.v, r.valid_from, r.valid_to) for r in hist.collect()), key=repr)
    assert got == _brute_history([(k, s, d, None if d else v) for k, s, d, v in events])


def test_history_is_order_independent_and_non_overlapping(spark, ranges):
    rows = [("a", t(i % 7), "v" + str(i % 3), "p" + str(i)) for i in range(40)]
    one = CH.cdc_history(spark.createDataFrame(rows, SCHEMA), ["k"], "seq", ["v"], ["payload"])
    random.Random(1).shuffle(rows)
    two = CH.cdc_history(spark.createDataFrame(rows, SCHEMA).repartition(5), ["k"], "seq", ["v"], ["payload"])
    assert sorted(one.collect()) == sorted(two.collect())
    spans = sorted((r.valid_from, r.valid_to) for r in one.collect())
    for (a0, a1), (b0, _) in zip(spans, spans[1:]):
        assert a1 is not None and a1 <= b0
    assert sum(r.is_current for r in one.collect()) == 1


def test_open_history_rows_equal_type1_state(spark):
    rnd = random.Random(3)
    ups = [(f"k{rnd.randrange(5)}", t(rnd.randrange(30)), rnd.choice("xyz"), "p") for _ in range(60)]
    dels = [(f"k{rnd.randrange(5)}", t(rnd.randrange(30)), None, "d") for _ in range(10)]
    up, de = spark.createDataFrame(ups, SCHEMA), spark.createDataFrame(dels, SCHEMA)
    hist = CH.cdc_history_with_deletes(up, de, ["k"], "seq", ["v"], ["payload"])
    current = {r.k: r.v for r in hist.where("is_current").collect()}
    state = {r.k: r.v for r in CH.cdc_latest_with_deletes(up, de, ["k"], ["seq"], ["payload"]).collect()}
    assert current == state


def test_snapshot_apply_classes(spark):
    schema = "id string, name string, price double"
    prev = spark.createDataFrame([("a", "A", 1.0), ("b", "B", None), ("c", "C", 3.0)], schema)
    cur = spark.createDataFrame([("a", "A", 1.0), ("b", "B", 2.0), ("d", "D", 4.0)], schema)
    out = {r.id: r.change for r in CH.snapshot_apply(prev, cur, ["id"], ["name", "price"]).collect()}
    assert out == {"a": "unchanged", "b": "update", "c": "delete", "d": "insert"}


def test_snapshot_history_absence_closes_and_return_reopens(spark, ranges):
    schema = "snap int, taken timestamp, id string, price double"
    rows = [(1, t(1), "a", 1.0), (2, t(2), "a", 1.0), (4, t(4), "a", 1.0),
            (1, t(1), "b", 5.0), (2, t(2), "b", 6.0), (3, t(3), "b", 6.0), (4, t(4), "b", 6.0),
            (3, t(3), "c", None)]
    hist = CH.snapshot_history(spark.createDataFrame(rows, schema), ["id"], "snap", "taken", ["price"])
    got = sorted((r.id, r.price, r.valid_from, r.valid_to) for r in hist.collect())
    assert got == [("a", 1.0, t(1), t(3)), ("a", 1.0, t(4), None),
                   ("b", 5.0, t(1), t(2)), ("b", 6.0, t(2), None), ("c", None, t(3), t(4))]


def test_restate_recent_replaces_window(spark):
    schema = "d date, c string, n bigint"
    day = dt.date(2024, 3, 17)
    target = spark.createDataFrame([(day, "x", 1), (day + dt.timedelta(1), "x", 1), (day + dt.timedelta(2), "y", 1)],
                                   schema)
    fresh = spark.createDataFrame([(day + dt.timedelta(1), "x", 5)], schema)
    out = CH.restate_recent(target, fresh, ["d", "c"], "d", F.lit(day + dt.timedelta(1)),
                            F.lit(day + dt.timedelta(3)))
    assert sorted(out.collect()) == sorted([(day, "x", 1), (day + dt.timedelta(1), "x", 5)])


def test_snapshot_changes_every_pair_by_brute_force(spark):
    from rivulet.operators.changes import snapshot_changes

    # made-up listings: products vanish and come back, values go null and back
    snaps = {1: {"a": ("x", 1.0), "b": ("y", None)},
             3: {"a": ("x", 1.0), "b": ("y", 2.0), "c": (None, None)},
             4: {"b": ("y", 2.0), "c": (None, None)},
             9: {"a": ("z", 1.0), "c": (None, 5.0)}}
    rows = [(v, k, n, p) for v, listing in snaps.items() for k, (n, p) in listing.items()]
    df = spark.createDataFrame(rows, "no int, pid string, name string, price double")
    got = sorted(tuple(r) for r in snapshot_changes(df, ["pid"], "no", ["name", "price"]).collect())
    want = []
    versions = sorted(snaps)
    for prev_v, v in zip(versions, versions[1:]):
        for k in set(snaps[prev_v]) | set(snaps[v]):
            before, after = snaps[prev_v].get(k), snaps[v].get(k)
            change = ("insert" if before is None else "delete" if after is None
                      else "unchanged" if before == after else "update")
            vals = after if after is not None else (None, None)
            want.append((prev_v, v, k, *vals, change))
    assert got == sorted(want)


def test_as_of_picks_the_version_valid_at_the_instant(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from rivulet.operators.changes import as_of

    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    hist = spark.createDataFrame([("k", "v1", t[0], t[2]), ("k", "v2", t[2], None), ("j", "w", t[0], t[1]),
                                  ("m", "late", t[4], None)], "key string, v string, valid_from timestamp, valid_to timestamp")
    assert sorted(tuple(r)[:2] for r in as_of(hist, F.lit(t[2])).collect()) == [("k", "v2")]
    assert sorted(tuple(r)[:2] for r in as_of(hist, F.lit(t[0])).collect()) == [("j", "w"), ("k", "v1")]


def test_heavy_keys_give_the_same_history(spark, monkeypatch):
    from rivulet.operators import sequence
    from rivulet.operators.changes import cdc_history

    # made-up changes: three keys with many versions, each split into ranges
    rows = [(k, i, f"v{(i // 3) % 4}") for k in ("a", "b", "c") for i in range(30)]
    df = spark.createDataFrame(rows, "k string, seq int, v string")
    expected = sorted(tuple(r) for r in cdc_history(df, ["k"], "seq", ["v"]).collect())
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", 4)
    assert sorted(tuple(r) for r in cdc_history(df, ["k"], "seq", ["v"]).collect()) == expected


def test_rows_bunched_in_time_are_spread(spark):
    from pyspark.sql import functions as F

    from rivulet.operators.sequence import assign_ranges

    # made-up readings: nine tenths of the key's rows fall into one short stretch
    df = spark.range(10_000).select(F.lit("k").alias("k"), F.when(F.col("id") % 10 == 0, F.col("id") * 1000)
                                    .otherwise(5_000_000 + F.col("id") / 100).alias("t"))
    sizes = [r["count"] for r in assign_ranges(df, ["k"], "t", rows_per_range=1000).groupBy("_seq_range").count().collect()]
    assert len(sizes) == 10 and sum(sizes) == 10_000 and max(sizes) < 1500


def test_heavy_keys_are_not_gathered_to_be_split(spark, capsys):
    from rivulet.operators.sequence import assign_ranges, with_neighbors

    df = spark.range(5000).selectExpr("if(id < 4000, 'heavy', string(id)) k", "id t")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for split in (assign_ranges(df, ["k"], "t", rows_per_range=1000), with_neighbors(df, ["k"], ["t"], [], rows_per_range=1000)):
            split.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
