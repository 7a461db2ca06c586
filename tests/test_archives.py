"""Archives read element by element."""

from __future__ import annotations

import io
import json
import random
import tracemalloc
import zipfile

import pytest

from rivulet.functions.jsontext import rename_keys, snake_key
from rivulet.sources import archives


def elements(text: str, array: str = "responses") -> list[str]:
    return list(archives.elements_of(io.StringIO(text), array))


def test_elements_stay_as_written(monkeypatch):
    monkeypatch.setattr(archives, "PIECE", 1)  # every value is cut into pieces
    text = ' {"a": {"responses": [9]}, "b": [1, {"c": []}], "responses" : [ 1.50, "x\\"]}", {"k": [true, null]}, -1e3 ], "z": "\\u00e9"} '
    assert elements(text) == ["1.50", '"x\\"]}"', '{"k": [true, null]}', "-1e3"]
    assert elements("[1, 2]") == elements('{"responses": {}}') == elements("{}") == elements("7") == []


@pytest.mark.parametrize("text", ["", "{", '{"responses": [1,]}', '{"responses": [1 2]}', '{"responses": [NaN]}', '{"responses": [1]} x', '{"a" 1}', '{1: 2}', '["x]'])
def test_text_that_is_not_json_is_refused(text, monkeypatch):
    for piece in (1, 1 << 16):
        monkeypatch.setattr(archives, "PIECE", piece)
        with pytest.raises(ValueError):
            elements(text)


def test_random_documents_survive(monkeypatch):
    rng = random.Random(2)

    def value(depth: int):
        kind = rng.randrange(7 if depth else 5)
        return [None, True, rng.randrange(-99, 99), rng.random() * 1e9, "é\"\\ü,]}"[rng.randrange(8):],
                [value(depth - 1) for _ in range(rng.randrange(4))] if depth else 0,
                {f"k{i}": value(depth - 1) for i in range(rng.randrange(4))} if depth else 0][kind]

    for _ in range(300):
        monkeypatch.setattr(archives, "PIECE", rng.randrange(1, 40))
        wanted = [value(3) for _ in range(rng.randrange(5))]
        text = json.dumps({"x": value(3), "responses": wanted, "y": value(3)}, indent=rng.choice([None, 2]))
        assert [json.loads(e) for e in elements(text)] == wanted


def test_long_members_take_little_memory():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive, archive.open("all.json", "w") as member:
        member.write(b'{"skipped": [' + b",".join([b'{"a": "' + b"x" * 90 + b'"}'] * 60_000) + b'], "responses": [')
        member.write(b",".join([b'{"responseId": "' + b"y" * 80 + b'"}'] * 60_000) + b"]}")
    content = packed.getvalue()
    tracemalloc.start()
    found = sum(1 for _ in archives._records(content, "responses"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 60_000 and peak < 4 << 20


def test_damaged_archives_are_reported(spark):
    def packed(name: str, text: str) -> bytearray:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as archive:
            archive.writestr(name, text)
        return bytearray(out.getvalue())

    good = packed("a.json", '{"responses": [{"a": 1}, 2]}')
    damaged = bytearray(good)
    damaged[40] ^= 1
    rows = [(1, good), (2, None), (3, bytearray(b"no zip")), (4, packed("a.JSON", "{}")), (5, packed("a.json", '{"responses": [1, 2')), (6, damaged), (7, packed("a.json", "{}"))]
    found = archives.archive_records(spark.createDataFrame(rows, "id int, content binary"), ["id"], "content", "responses").collect()
    assert [(r.id, r.member, r.position, r.record) for r in found if r.id == 1] == [(1, "a.json", 0, '{"a": 1}'), (1, "a.json", 1, "2")]
    assert [(r.id, r.record, bool(r.error)) for r in found if r.id > 1] == [(i, None, True) for i in (2, 3, 4, 5, 6)]


def test_renamed_keys_may_meet():
    assert rename_keys('{"aB": 1, "a_b": 2.50, "QIDaB": [{"XMLFile": 1e400}], "é\\ud800": "\\ud800"}', snake_key) == (
        '{"a_b":2.50,"QIDaB":[{"xml_file":1e400}],"\\u00e9\\ud800":"\\ud800"}', 4)
    assert rename_keys("[1, NaN]", snake_key) == rename_keys(None, snake_key) == (None, None)
