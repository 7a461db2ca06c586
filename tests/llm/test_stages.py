"""Stages of corpus preparation on tables with columns named like the stages' own, and texts that tempt the key search."""

from __future__ import annotations

import base64
import random
import time

import pytest

from rivulet.llm import mixing, quality, secrets, simhash, warc

NAMES = ("_copy", "_row", "_of", "_copies", "_threshold", "_stays", "_cutoffs", "row", "copy", "of", "key", "component", "source_size")


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ash birch cedar elm fir hazel larch maple oak pine rowan willow".split(), k=120)) + "." for _ in range(20)]
    texts += [texts[0], texts[1] + " oak", "short", None]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *[f"{name}-{i}" for name in NAMES]) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in NAMES)
    return spark.createDataFrame(rows, schema)


def intact(found, docs) -> set[int]:
    rows = {r.doc_id: r for r in docs.collect()}
    kept = found.collect()
    assert found.columns == docs.columns and all(r == rows[r.doc_id] for r in kept)
    return {r.doc_id for r in kept}


def test_stages_keep_all_columns(spark, docs):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int")
    assert intact(quality.keep_good(docs, labels), docs) == set(range(22))
    assert intact(simhash.one_per_group(docs, "doc_id", "text"), docs) == set(range(20)) | {22, 23}
    assert intact(mixing.mixed_documents(spark, docs), docs)
    for stage in (lambda d: quality.keep_good(d, labels), lambda d: simhash.one_per_group(d, "doc_id", "text"), lambda d: mixing.mixed_documents(spark, d)):
        assert stage(docs.limit(0)).count() == 0


def test_lines_like_keys_are_searched_once():
    # made up for the test: every line begins like a key of the whole text's length
    rng = random.Random(4)
    size = 1 << 21
    starts = [b"0\x83" + size.to_bytes(3) + b"\2\1\0" + more for more in (b"\2\x82\1\1", b"0\x0d\6\x09", b"\4\x82\4\0", b"\2\0" * 18)]
    starts.append(secrets.OPENSSH + (4).to_bytes(4) + b"none" + size.to_bytes(4))
    lines = [base64.b64encode(rng.choice(starts).ljust(48, b"\2")[:48]) for _ in range(46_000)]
    begin = time.monotonic()
    assert secrets.find_secrets(b"\n".join(lines)) == []
    assert time.monotonic() - begin < 30


def test_many_records_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 1 << 14)
    rows = [(i, f"http://site{i % 50}.example/{i}", f"<p>{i * 7919}</p>" * 20) for i in range(2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_index(warc.write_archives(pages, f"{tmp_path}/warc"), f"{tmp_path}/blocks")
    records = warc.read_records(warc.lookup(index, pages), f"{tmp_path}/warc")
    assert sorted((r.page_id, r.payload.decode()) for r in records.collect()) == [(i, html) for i, _, html in rows]
    assert records.rdd.getNumPartitions() > 4
