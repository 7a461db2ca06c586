"""Series operators and interval joins against brute-force references (readings are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rivulet.operators import relate as R
from rivulet.operators import sequence

T0 = dt.datetime(2024, 2, 1)


def m(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture(params=[None, 3], ids=["whole-tags", "split-tags"])
def ranges(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(sequence, "ROWS_PER_RANGE", request.param)
    return request.param


def series_rows(seed=5):
    rnd = random.Random(seed)
    rows = []
    for tag, n in (("hot", 40), ("t1", 6), ("t2", 1)):
        times = sorted(rnd.sample(range(-30, 120), n))
        rows += [(tag, m(x + rnd.choice([0, 0.5])), float(rnd.randrange(100))) for x in times]
    return list({(r[0], r[1]): r for r in rows}.values())


def interp(rows, tag, g):
    pts = sorted((ts, v) for t, ts, v in rows if t == tag)
    before = [p for p in pts if p[0] <= g]
    after = [p for p in pts if p[0] > g]
    if before and before[-1][0] == g:
        return before[-1][1]
    if not before or not after:
        return None
    (pt, pv), (nt, nv) = before[-1], after[0]
    return pv + (nv - pv) * (g - pt).total_seconds() / (nt - pt).total_seconds()


def test_overlapping_intervals_match_all_pairs(spark):
    rnd = random.Random(11)
    frames = []
    for i in range(60):
        start = m(rnd.randrange(0, 20000))
        end = None if rnd.random() < 0.1 else start + dt.timedelta(minutes=rnd.randrange(0, 3000))
        frames.append((f"f{i:03d}", f"e{rnd.randrange(4)}", start, end))
    df = spark.createDataFrame(frames, "frame_id string, el string, s timestamp, e timestamp")
    got = sorted((r.frame_id_a, r.frame_id_b) for r in
                 R.overlapping_intervals(df, "el", "frame_id", "s", "e", bucket_seconds=3600).collect())
    big = dt.datetime.max
    want = sorted((a[0], b[0]) for a in frames for b in frames
                  if a[1] == b[1] and a[0] < b[0] and a[2] <= (b[3] or big) and b[2] <= (a[3] or big))
    assert got == want
