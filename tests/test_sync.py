"""Syncs that resume from stored cursors: a second run reads what is new and gives what a full run gives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from rivulet.plans import analytics, chat, landing


def day(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("job, table, early", [
    (chat.chat_messages_sync, "chat_messages", "last_modified_at < '2024-02-15'"),
    (analytics.install_reports_sync, "export_lines", "substring(file_name, -14, 10) < '2024-02-15'"),
    (landing.ingest_cdc_orders_with_deletes, "change_records", "cursor_at < '2024-02-15'"),
])
def test_two_runs_give_what_one_gives(spark, sf01, tmp_path, job, table, early):
    everything = spark.read.parquet(os.path.join(sf01, f"{table}.parquet"))
    everything.where(early).write.parquet(f"{tmp_path}/half/{table}.parquet")
    once = {str(r) for r in job(spark, sf01).collect()}
    half = {str(r) for r in job(spark, f"{tmp_path}/half", f"{tmp_path}/target").collect()}
    assert 0 < len(half) and half != once
    assert {str(r) for r in job(spark, sf01, f"{tmp_path}/target").collect()} == once
