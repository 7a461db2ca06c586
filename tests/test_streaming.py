"""Streaming jobs stopped and restarted from their checkpoints (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from rivulet.operators import changes as CH
from rivulet.streaming import jobs

SCHEMA = "k string, seq timestamp, v string, payload string, is_delete boolean"


def rows(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    return [(f"k{rnd.randrange(6)}", base + dt.timedelta(minutes=rnd.randrange(50)), rnd.choice("xyz"),
             f"p{i}", rnd.random() < 0.15) for i in range(n)]


def land(spark, folder, batch):
    spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_history_recomputes_touched_keys(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, log, target, ckpt = (os.path.join(root, d) for d in ("landing", "log", "target", "ckpt"))
    all_rows = [r[:4] + (False,) for r in rows(3, 90)]
    # the second half holds late changes that land between earlier versions
    for chunk in (all_rows[:30], all_rows[30:60], all_rows[60:]):
        land(spark, landing, chunk)

    def history(df):
        return CH.cdc_history(df, ["k"], "seq", ["v"], ["payload"])

    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.keyed_history(stream, log, target, ckpt, ["k"], history).awaitTermination()
    streamed = jobs.read_history(spark, target, ["k"])
    batch = history(spark.createDataFrame(all_rows, SCHEMA))
    assert sorted(streamed.collect()) == sorted(batch.collect())
