"""Reports over whole tables against the same rules applied row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pytest

from rivulet.operators import relate, sequence
from rivulet.plans import analytics, audience, audit, crm, landing, patients, tags
from tests.test_landing_rules import landed_rows
from tests.test_whole_tables import parsed, root, table, tuples


def naive(t):
    return t and t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def close(found, expected):
    """Equal keys, and values equal but for rounding."""
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        for a, b in zip(found[key], values, strict=True):
            assert a == b or isinstance(b, float) and a is not None and math.isclose(a, b, rel_tol=1e-9), (key, found[key], values)


@pytest.fixture
def visits(spark, root):
    """Events in order, each session's events, and the first event of each user."""
    events = sorted(analytics.events(spark, root).collect(), key=lambda e: (e.event_time is not None, e.event_time, e.insert_id))
    sessions, firsts = defaultdict(list), {}
    for e in events:
        firsts.setdefault(e.distinct_id, e.insert_id)
        if e.session_id is not None:
            sessions[e.session_id].append(e)
    return sessions, {i for user, i in firsts.items() if user is not None}


def test_landing_pages(spark, root, visits):
    sessions, firsts = visits
    groups = defaultdict(list)
    for events in sessions.values():
        url = events[0].current_url
        page = re.split("[?#]", url.split("://", 1)[1])[0].partition("/") if url and "://" in url else None
        groups[events[0].event_time.date(), "/" + page[2] if page else "(not set)"].append(events)
    expected = {}
    for key, group in groups.items():
        events = [e for s in group for e in s]
        expected[key] = (len(group), len({e.distinct_id for e in events} - {None}), sum(e.insert_id in firsts for e in events),
                         sum(e.event == "Purchase" for e in events), sum(e.revenue or 0.0 for e in events))
    close({r[:2]: r[2:] for r in tuples(audience.landing_page_report(spark, root))}, expected)


def test_new_and_returning_users(spark, root, visits):
    sessions, firsts = visits
    groups = defaultdict(list)
    for events in sessions.values():
        user = events[0].distinct_id
        new = any(e.insert_id in firsts and e.distinct_id == user for e in events)
        groups[events[0].event_time.date(), "(not set)" if user is None else "new" if new else "returning"].append((user, len(events)))
    expected = {key: (len({u for u, _ in g} - {None}), len(g), sum(n > 1 for _, n in g) / len(g)) for key, g in groups.items()}
    close({r[:2]: r[2:] for r in tuples(audience.user_retention_report(spark, root))}, expected)


def test_url_paths(spark):
    urls = {"https://a.example?x=/b": "/", "https://a.example/b/C#d?e": "/b/C", "https://a.example": "/", "a.example/b": "(not set)", None: "(not set)"}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.path for r in df.select("url", audience.url_path(df.url).alias("path")).collect()} == urls


def test_newest_report_page_wins(spark, root):
    expected = {}
    for page in sorted((r for r in table(root, "service_pages") if r["service"] == "reports"), key=lambda r: (r["fetched_at"], r["page_id"])):
        body = parsed(page["body"])
        for row in (body.get("rows") or []) if isinstance(body, dict) else []:
            named = {}
            for kind in ("dimension", "metric"):
                named |= dict(zip([h["name"] for h in body[f"{kind}Headers"]], [v.get("value") for v in row[f"{kind}Values"]]))
            try:
                date = dt.datetime.strptime(re.fullmatch("[0-9]{8}", named.get("date") or "")[0], "%Y%m%d").date()
            except (TypeError, ValueError):
                continue
            whole = [int(v) if re.fullmatch("-?[0-9]+", v or "") else None for v in (named.get(n) for n in ("activeUsers", "sessions", "screenPageViews"))]
            try:
                rate = float(named.get("engagementRate"))
            except (TypeError, ValueError):
                rate = None
            expected[page["subject"], date, named.get("country")] = (*whole, rate)
    close({r[:3]: r[3:] for r in tuples(audience.report_pages_sync(spark, root))}, expected)


def test_patient_lists_keep_order_and_gaps(spark):
    # a made-up patient
    body = {"name": [{"family": "Öst", "given": ["A", None, "A"]}, None, {}, {"use": "old", "text": " x "}], "address": [{"postalCode": "1", "line": "no list"}]}
    df = spark.createDataFrame([("p", json.dumps(body)), ("q", "{}")], "id string, text string").selectExpr("id", "parse_json(text) resource")
    found = {r.patient_id: r.asDict(recursive=True) for r in patients.directory(df).collect()}
    assert found["p"]["names"] == [{"family": "Öst", "given": ["A", None, "A"], "text": None, "use": None}, None, None,
                                   {"family": None, "given": [], "text": " x ", "use": "old"}]
    assert found["p"]["addresses"] == [{"use": None, "line": [], "city": None, "district": None, "postal_code": "1", "country": None}]
    assert found["q"] == {"patient_id": "q", "names": [], "telecom": [], "addresses": [], "identifiers": []}


def test_patient_timelines(spark, root):
    found = [(False, r["page_id"], place, (e or {}).get("resource")) for r in table(root, "api_pages") if r["source"] == "clinical"
             for body in [parsed(r["body"])] if isinstance(body, dict) for place, e in enumerate(body.get("entry") or [])]
    found += [(True, r["export_id"], 0, parsed(r["resource"])) for r in table(root, "clinical_exports")]

    def time(text):
        try:
            return naive(dt.datetime.fromisoformat(text + "T00:00:00Z" if len(text) == 10 else text))
        except (TypeError, ValueError):
            return None

    newest = {}
    for *source, r in found:
        if isinstance(r, dict) and r.get("resourceType") is not None and r.get("id") is not None:
            at = (time((r.get("meta") or {}).get("lastUpdated")) or dt.datetime.min, *source)
            newest[r["resourceType"], r["id"]] = max(newest.get((r["resourceType"], r["id"]), (at, r)), (at, r), key=lambda v: v[0])
    timelines = defaultdict(list)
    for (kind, name), (_, r) in newest.items():
        person = next((p for p in ((r.get(f) or {}).get("reference") for f in ("subject", "patient", "beneficiary")) if p), "")
        times = [(r.get(path[0]) or {}).get(path[1]) if path[1:] else r.get(path[0]) for path in patients.TIMES]
        concept = next((r[c] for c in patients.CONCEPTS if r.get(c) is not None), None)
        concept = concept if isinstance(concept, dict) else {}
        code = ((concept.get("coding") or [{}])[0] or {}).get("code")
        if person.startswith("Patient/"):
            at = time(next((t for t in times if t is not None), None))
            timelines[person[8:]].append((at is None, at or dt.datetime.min, kind, name, concept.get("text") if code is None else code))
    expected = {(p, n): (kind, name, None if undated else at, code) for p, line in timelines.items()
                for n, (undated, at, kind, name, code) in enumerate(sorted(line, key=lambda x: x[:4]), 1)}
    assert {r[:2]: r[2:] for r in tuples(patients.patient_timeline(spark, root))} == expected and expected


def test_numbers_continue_across_slices(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = sequence.numbered(spark.range(1000).selectExpr("id", "if(id % 10 = 0, 'b', 'a') key"), "key", [relate.F.col("id").desc()], "n").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    for key in "ab":
        assert [r.id for r in sorted(rows, key=lambda r: r.n) if r.key == key] == sorted((r.id for r in rows if r.key == key), reverse=True)
        assert {r.n for r in rows if r.key == key} == set(range(1, 1 + sum(r.key == key for r in rows)))


def test_companies_count_links_once(spark):
    # made-up objects; deal 1 is listed by both sides, ticket 9 isn't current
    none = {"contacts": [], "companies": [], "deals": [], "tickets": []}
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("companies", "1", day(1), "One", None, none | {"deals": ["1", "1", None], "tickets": ["9"]}), ("companies", "2", day(5), None, None, none),
            ("companies", "3", day(7), "Three", None, none), ("deals", "1", day(3), None, 2.5, none | {"companies": ["1", "2"]}),
            ("deals", "2", day(2), None, None, none | {"companies": ["1", "8"]}), ("contacts", "1", day(4), None, 9.0, none | {"companies": ["1"]})]
    lists = ", ".join(f"{k}: array<string>" for k in none)
    df = spark.createDataFrame(rows, f"object_type string, id string, updated_at timestamp, name string, amount double, links struct<{lists}>")
    assert sorted(tuples(crm.companies_with_links(df))) == [
        ("1", "One", 1, 2, 0, 2.5, day(4)), ("2", None, 0, 1, 0, 2.5, day(5)), ("3", "Three", 0, 0, 0, 0.0, day(7))]


def test_company_links_over_the_whole_table(spark, root):
    current = {(r.object_type, r.id): r for r in crm.crm_objects_sync(spark, root).collect()}
    listed = {(r.object_type, r.id, r.updated_at): r for r in crm.association_ids(crm.current_objects(crm.objects(spark, root)), crm.ASSOCIATION_KINDS).collect()}
    links = defaultdict(set)
    for r in listed.values():
        for kind in crm.ASSOCIATION_KINDS:
            for other in r[kind]:
                if "companies" in (r.object_type, kind) and r.object_type != kind:
                    company, linked = ((r.object_type, r.id), (kind, other))[::1 if r.object_type == "companies" else -1]
                    if linked in current:
                        links[company[1]].add(linked)
    expected = {}
    for (kind, name), r in current.items():
        if kind == "companies":
            amounts = [current[o].properties.get("amount") for o in links[name] if o[0] == "deals"]
            amounts = [float(a) for a in amounts if re.fullmatch(r"\s*[-+]?[0-9.]+(e[-+]?[0-9]+)?\s*", a or "", re.I)]
            expected[name,] = (r.properties.get("name"), *[sum(o[0] == k for o in links[name]) for k in ("contacts", "deals", "tickets")],
                               sum(amounts, 0.0), max([r.updated_at, *[current[o].updated_at for o in links[name]]]))
    close({r[:1]: r[1:] for r in tuples(crm.company_overview(spark, root))}, expected)


def merged(intervals):
    """Intervals joined where they overlap or touch."""
    found = []
    for begin, end in sorted(intervals):
        if found and begin <= found[-1][1]:
            found[-1][1] = max(found[-1][1], end)
        else:
            found.append([begin, end])
    return found


def test_gaps_between_reads(spark, root, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", 2)
    reads = defaultdict(list, {r["tag_webid"]: [] for r in table(root, "points")})
    for r in table(root, "tag_pages"):
        reads[r["tag_webid"]] += [(naive(r["request_start"]), naive(r["request_end"]))] if r["request_start"] < r["request_end"] else []
    first, last = min(a for r in reads.values() for a, _ in r), max(b for r in reads.values() for _, b in r)
    expected = set()
    for tag, intervals in reads.items():
        edges = [first, *[t for interval in merged(intervals) for t in interval], last]
        expected |= {(tag, a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b}
    found = tuples(tags.tag_read_gaps(spark, root))
    assert set(found) == expected and len(found) == len(expected)


def frame_rows(root):
    for f in table(root, "event_frames"):
        yield f, {f["primary_element_id"], *(f["referenced_element_ids"] or [])} - {None}, naive(f["start_time"]), naive(f["end_time"])


def test_pairs_of_frame_and_silent_tag_are_never_shuffled(spark, root, capsys):
    tags.frame_reading_summary(spark, root).explain()
    made_last, below = capsys.readouterr().out.split("Generate inline", 1)
    assert "Exchange" not in made_last and "Join" not in made_last and "Exchange" in below


def test_elements_with_many_tags_are_dealt_out(spark, root, monkeypatch):
    whole = tuples(tags.frame_reading_summary(spark, root))
    monkeypatch.setattr(tags, "TAGS_TOGETHER", 1)
    close({r[:2]: r[2:] for r in tuples(tags.frame_reading_summary(spark, root))}, {r[:2]: r[2:] for r in whole})


def test_ancestors_on_loops_and_long_chains(spark):
    chain = [(str(i), str(i - 1) if i else "") for i in range(70)]
    nodes = spark.createDataFrame([*chain, ("x", "y"), ("y", "z"), ("z", "x"), ("own", "own"), ("lost", "gone")], "id string, up string")
    found = tuples(relate.ancestors(nodes, "id", "up"))
    assert len(found) == len(set(found)) == 70 * 71 // 2 + 9 + 1 + 1
    assert {b for a, b in found if a == "x"} == set("xyz") and {b for a, b in found if a == "69"} == {str(i) for i in range(70)}


def test_changes_of_fields_rebuild_the_tables(spark, root):
    log = defaultdict(list)
    for r in audit.field_change_log(spark, root).collect():
        old, new = (r.old_text, r.new_text) if r.old_number is None and r.new_number is None else (r.old_number, r.new_number)
        assert old != new and (r.operation != "insert" or old is None) and (r.operation != "delete" or new is None)
        log[r.source_table, r.record_key].append((r.changed_at, r.field, old, new))
    records = landing.landed(spark, root)
    versions = {"users": landing.users_history(records), "orders": landing.orders_history(records), "metrics": landing.metrics_history(records)}
    current, changes = defaultdict(dict), 0
    for name, history in versions.items():
        for r in history.where("is_current").collect():
            fields = r.asDict()
            key = str(fields.pop(history.columns[0]))
            current[name, key] = {f: v for f, v in fields.items() if f not in audit.VERSION_COLUMNS and v is not None}
    for key, moves in log.items():
        state = {}
        for _, field, old, new in sorted(moves, key=lambda m: m[:2]):
            assert state.get(field) == old
            state[field] = new
            changes += 1
        assert {f: v for f, v in state.items() if v is not None} == {f: float(v) if isinstance(v, int) or hasattr(v, "as_tuple") else v
                                                                     for f, v in current.get(key, {}).items()}
    assert changes and all(key in log for key, fields in current.items() if fields)


def test_changes_of_heavy_keys_are_not_gathered(spark, tmp_path, monkeypatch, capsys):
    # made-up records: one heavy key in each table, one of them deleted in between
    rows = [(t, "deletes" if (t, h) == ("orders", 30) else "changes", "heavy" if h < 60 else f"k{h}", h, json.dumps({"name": f"n{h // 2}", "status": f"s{h // 3}"}))
            for t in ("users", "orders", "metrics") for h in range(70)]
    landed_rows(spark, str(tmp_path), rows)
    whole = sorted(map(repr, audit.field_change_log(spark, str(tmp_path)).collect()))
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", 10)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = audit.field_change_log(spark, str(tmp_path))
        split.explain()
        plan = capsys.readouterr().out
        assert sorted(map(repr, split.collect())) == whole and len(whole) > 60
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
