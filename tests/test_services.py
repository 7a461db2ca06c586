"""Ticket comments and spreadsheet records over made-up pages and sheets."""

from __future__ import annotations

import datetime as dt
import json

from rivulet.plans import services


def test_ticket_comments_inherit_and_newest_wins(spark):
    comment = lambda **fields: {"event_type": "Comment", **fields}
    event = lambda *children, **fields: {"ticket_id": 7, "created_at": "2024-01-01T00:00:00Z", "child_events": list(children), **fields}
    pages = [
        (1, {"ticket_events": [event(comment(id=1, body=" old "), comment(id=1, body=" new ", public=False), {"event_type": "comment", "id": 9}),
                               event(comment(body="from event", ticket_id=None), id=2), event(comment(id=None), id=3)]}),
        (2, {"ticket_events": [event(comment(id=4, created_at="2024/02/03 04:05:06", author_id=5)), event(comment(id=1, created_at="soon"))]}),
        (3, [])]
    df = spark.createDataFrame([(i, json.dumps(b)) for i, b in pages] + [(4, None)], "page_id long, body string")
    day = dt.datetime(2024, 1, 1)
    assert [tuple(r) for r in services.ticket_comments(df).orderBy("id").collect()] == [
        (1, 7, day, None, False, " new "), (2, None, day, None, None, "from event"), (4, 7, dt.datetime(2024, 2, 3, 4, 5, 6), 5, None, None)]


def test_sheet_records(spark):
    rows = [("a", 1, [" Order  Date ", "id", "__id__", "!!!", None, "x__y"]), ("a", 2, ["1", "2", "3", None]),
            ("a", 3, list("abcdefgh")), ("b", 2, ["no header"]), ("c", 1, None), ("c", 2, ["1"])]
    df = spark.createDataFrame([("s", *r) for r in rows], "spreadsheet_id string, sheet_name string, row_no long, cells array<string>")
    found = {(r.sheet_name, r.row_no): r.fields for r in services.records_of(df).collect()}
    assert found == {("a", 2): {"Order_Date": "1", "id": "3", "_col3": "", "_col4": "", "x_y": ""},
                     ("a", 3): {"Order_Date": "a", "id": "c", "_col3": "d", "_col4": "e", "x_y": "f"}, ("c", 2): {}}
