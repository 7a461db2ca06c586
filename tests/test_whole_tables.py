"""Jobs over whole tables against the same rules applied row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import re
import statistics
import zipfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rivulet.plans import analytics, crm, feeds, landing, services


@pytest.fixture(params=["sf0.01", "odd"])
def root(data_root, request):
    return os.path.join(data_root, request.param)


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def parsed(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def tuples(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_mailboxes_replay_their_history(spark, root):
    pages = [r for r in table(root, "service_pages") if r["service"] == "mailbox"]
    records = defaultdict(lambda: (set(), set()))
    for page in pages:
        body = parsed(page["body"])
        for record in (body.get("history") or []) if isinstance(body, dict) else []:
            for kind, field in enumerate(("messagesAdded", "messagesDeleted")):
                for change in record.get(field) or []:
                    named = change["message"]
                    records[page["subject"], int(record["id"])][kind].update({("message", named.get("id")), ("thread", named.get("threadId"))})
    state = {}
    for (mailbox, at), (added, deleted) in sorted(records.items(), key=lambda r: r[0][1]):
        state |= {(mailbox, *named): (at, gone) for gone, names in ((False, added), (True, deleted)) for named in names if named[1]}
    assert {r[:3]: r[3:] for r in tuples(services.mailbox_sync(spark, root))} == state


def test_team_pages_are_crawled_one_by_one(spark, root):
    last = {}
    for r in sorted(table(root, "link_responses"), key=lambda r: r["attempt"]):
        last[r["request_url"]] = r

    def items(url):
        seen = set()
        while url and url not in seen and last.get(url, {}).get("status") == 200 and isinstance(parsed(last[url]["body"]), dict):
            seen.add(url)
            body = parsed(last[url]["body"])
            yield from body.get("value") or []
            url = body.get("nextLink")

    members = {}
    for start in [url for url in last if url.endswith("/teams")]:
        for team in {t["id"] for t in items(start)} - {None}:
            for m in items(f"{start}/{team}/members"):
                if m["id"] is not None:
                    members[team, m["id"]] = (m.get("displayName"), "owner" in (m.get("roles") or []))
    assert {r[:2]: r[2:] for r in tuples(services.team_members_crawl(spark, root))} == members and members


def test_journeys_follow_their_steps_in_order(spark, root):
    events = sorted((e for e in analytics.events(spark, root).collect() if e.event_time), key=lambda e: (e.event_time, e.insert_id))
    expected = {}
    for journey, steps in analytics.JOURNEYS.items():
        done, sets = defaultdict(int), defaultdict(lambda: [0, set(), set()])
        for e in events:
            step = next((i for i, names in enumerate(steps, 1) if e.event in names), None)
            if step:
                figures = sets[journey, e.event_time.date(), step]
                figures[0] += 1
                for place, who in ((1, ("user", e.distinct_id)), (2, ("session", e.session_id))):
                    if who[1] is not None and done[who] >= step - 1:
                        figures[place].add(who)
                        done[who] = max(done[who], step)
        expected |= {key: (n, len(users), len(sessions)) for key, (n, users, sessions) in sets.items()}
    assert {r[:3]: r[3:] for r in tuples(analytics.shopping_journeys(spark, root))} == expected


def test_catalogue_has_every_path_and_type(spark, root):
    expected = defaultdict(list)

    def walk(value, path, found):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}[type(value)]
        found.add((path, kind))
        for key, member in value.items() if isinstance(value, dict) else (("[]", v) for v in value) if isinstance(value, list) else ():
            walk(member, path + "[]" if isinstance(value, list) else f"{path}.{key}" if path else key, found)

    for name, group, text, at in feeds.JSON_TABLES:
        for r in table(root, name):
            if r[text] is not None:
                found = set()
                try:
                    walk(json.loads(r[text]), "", found)
                except ValueError:
                    found = {("", "invalid")}
                for path, kind in found:
                    expected[name, r[group], path, kind].append(r[at].replace(tzinfo=None))
    found = {r[:4]: r[4:] for r in tuples(feeds.json_schema_catalog(spark, root))}
    assert found == {key: (len(times), min(times), max(times)) for key, times in expected.items()}


def test_settings_go_before_declared_modes(spark, root):
    rows = defaultdict(list)
    for r in table(root, "change_records"):
        payload = parsed(r["payload"])
        if r["feed"] == "changes" and r["record_key"] and r["cursor_at"] and isinstance(payload, dict):
            key = payload.get("host") if r["source_table"] == "metrics" else r["record_key"]
            if key is not None:
                rows[r["source_table"]].append((key, r["cursor_at"].replace(tzinfo=None), r["payload"]))
    expected = Counter((name, key, payload, at, None) for name in ("orders", "events") for key, at, payload in rows[name])
    expected += Counter(("metrics", key, payload, at, None) for key, (at, payload) in {k: (a, p) for k, a, p in sorted(rows["metrics"])}.items())
    versions = defaultdict(list)
    for (key, at), payload in {(k, a): p for k, a, p in sorted(rows["users"])}.items():
        values = [json.loads(payload).get(field) for field in ("email", "display_name", "status")]
        if not versions[key] or versions[key][-1][2] != values:
            versions[key].append((at, payload, values))
    for key, of in versions.items():
        expected += Counter(("users", key, payload, at, later[0] if later else None) for (at, payload, _), later in zip(of, [*of[1:], None]))
    assert Counter(tuples(landing.ingest_with_table_settings(spark, root))) == expected


def number(value) -> bool:
    try:
        return not isinstance(value, (bool, dict, list)) and float(value) is not None
    except ValueError:
        return False


def test_breaches_of_the_contract_are_counted(spark, root):
    keys = {"events": "event_id", "users": "user_id", "orders": "order_id", "metrics": "metric_id"}
    expected = defaultdict(lambda: [0] * 7)
    for r in table(root, "change_records"):
        payload, key = parsed(r["payload"]), keys[r["source_table"]]
        good = isinstance(payload, dict)
        payload = payload if good else {}
        value = payload.get("value") if isinstance(payload.get("value"), dict) else {}
        numbers = [n for n in (payload.get("amount"), value.get("count"), value.get("measure")) if n is not None]
        rest = [v for k, v in payload.items() if k not in (key, "created_at" if key == "event_id" else "updated_at")]
        flags = (True, not good, r["record_key"] is None, r["cursor_at"] is None, good and payload.get(key) is None,
                 good and r["feed"] == "changes" and not any(v is not None for v in rest), not all(map(number, numbers)))
        counts = expected[r["source_table"], r["feed"]]
        counts[:] = [n + flag for n, flag in zip(counts, flags)]
    assert {r[:2]: list(r[2:]) for r in tuples(feeds.contract_violations(spark, root))} == expected


def test_paths_are_held_against_the_declared_ones(spark, root):
    seen = Counter()
    for r in table(root, "change_records"):
        payload = parsed(r["payload"])
        for key, value in payload.items() if isinstance(payload, dict) else ():
            seen.update([(r["source_table"], key), *((r["source_table"], f"{key}.{k}") for k in (value if isinstance(value, dict) else ()))])
    declared = {(name, path) for name, paths in feeds.DECLARED_PATHS.items() for path in paths}
    status = lambda of: "never_seen" if of not in seen else "matching" if of in declared else "undeclared"
    assert {r[:2]: r[2:] for r in tuples(feeds.schema_drift(spark, root))} == {of: (status(of), seen[of]) for of in declared | set(seen)}


def test_archived_objects_are_deleted(spark, root):
    time = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=None)
    last = {}
    for r in table(root, "crm_objects"):
        at = r["archived_at"] or r["updated_at"] if r["archived"] else r["updated_at"]
        event = (time(at), r["archived"], r["properties"])
        key = r["object_type"], r["id"]
        last[key] = max(last.get(key, event + (r,)), event + (r,), key=lambda e: e[:3])
    clean = lambda v: None if v in ("", {}, None) else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    expected = {key: (time(r["updated_at"]), {k: clean(v) for k, v in json.loads(r["properties"]).items()})
                for key, (_, archived, _, r) in last.items() if not archived}
    assert {(r.object_type, r.id): (r.updated_at, r.properties) for r in crm.crm_objects_sync(spark, root).collect()} == expected


def test_presets_have_one_report_each(spark, root):
    found = {}
    for r in analytics.preset_reports(spark, root).collect():
        found.setdefault(r.preset, set()).add((r.date, r.dimension_1, r.events, r.users, r.sessions))
    assert len(found) == 15 and found["purchase_journey"] != found["checkout_journey"]
    traffic = {(r.date, r.source): r.sessions for r in analytics.traffic_report(spark, root).collect()}
    assert sum(s for *_, s in found["traffic"]) >= sum(traffic.values())
