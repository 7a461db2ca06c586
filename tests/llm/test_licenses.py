"""Licence notices against plain searches of the same texts."""

from __future__ import annotations

import random
import re

from rivulet.llm.licenses import LICENSE_WORD, NOTICES, PHRASES, Notice, NoticeFinder, document_licenses, find_notices


def fewest_edits(words: str, text: str) -> int:
    """Edits between ``words`` and the most similar part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(words, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return min(row)


def test_finds_every_notice_within_its_edits():
    rng = random.Random(5)
    notices = [Notice("a", "gnu general public license", 2), Notice("b", "redistribution and use in source", 4), Notice("c", "mit license", 1)]
    finder = NoticeFinder(notices)
    near = 0
    for _ in range(400):
        letters = list(rng.choice(notices).words)
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "q"])
        text = f"some words {''.join(letters)} and more"
        found = {place.notice for place in finder.places(text.encode())[1]}
        spaced = f" {' '.join(text.split())} "
        for number, notice in enumerate(notices):
            within = fewest_edits(f" {notice.words} ", spaced) <= notice.edits
            assert (number in found) == within, text
            near += within
    assert near > 100


def test_places_are_spans_of_the_original_text():
    text = "Ümläut - Permision is hereby granted, free of charge, to any persn obtaining\n a copy of this software! CC-BY-NC"
    found = NoticeFinder(PHRASES + NOTICES).places(text.encode())[1]
    labels = [((PHRASES + NOTICES)[p.notice].label, text[p.begin:p.end], p.word, p.edits) for p in found]
    assert labels == [("mit", text[9:text.index("!")], 1, 2), ("cc-by-nc", "CC-BY-NC", 17, 0)]


def test_versions_and_other_licences_are_told_apart():
    finder = NoticeFinder(PHRASES + NOTICES)
    labels = lambda text: {(PHRASES + NOTICES)[p.notice].label for p in finder.places(text.encode())[1]}
    assert labels("Apache Licence, Version 2.0") == {"apache-2"}
    assert labels("Apache License, Version 1.1") == set()
    assert labels("GNU Lesser General Public License") == {"lgpl"}
    assert labels("under the site license") == set()


def test_phrases_equal_a_word_by_word_search(spark, sf01):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    found = {r.doc_id: r for r in document_licenses(spark, sf01).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = [w.lower() for w in LICENSE_WORD.findall(text)]
        places = [(i, p.label) for p in PHRASES for i in range(len(words)) if words[i:i + len(p.words.split())] == p.words.split()]
        row = found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert row.score == 1 or not places
        assert len(re.findall("CC BY-NC", text)) <= row.n_base


def test_odd_rows(spark):
    long = "word " * 300_000 + "under the MIT license"
    rows = [(1, None, "x"), (1, "", "x"), (None, "under the MIT license under the MIT license", None), (2, long, "x"), (2, long, "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, places string")
    found = sorted((r.doc_id or 0, r.n_words, [(p.word, p.edits) for p in r.places]) for r in find_notices(df, ["doc_id"], "text", PHRASES).collect())
    assert found == [(0, 8, [(0, 0), (4, 0)]), (1, 0, []), (1, 0, []), (2, 300_004, [(300_000, 0)]), (2, 300_004, [(300_000, 0)])]
    assert find_notices(df.limit(0), ["doc_id"], "text").count() == 0
