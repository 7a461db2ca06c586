"""Licence notices in texts, found although words are misspelt, cut short or punctuated differently.

A text is read as its words: ASCII capitals lower-cased, runs of letters and digits joined by single spaces. A notice
with k allowed edits is cut into k + 1 pieces. Whatever the edits, one piece stands unchanged in the text, so an
automaton that looks for all pieces at once finds every candidate. The ``regex`` library then matches the notice with
bounded errors around each candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text import bound_batches, documents, utf8

#: Words here: runs of ASCII letters, digits and all characters beyond ASCII.
LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: For each byte: capitals become small letters, other ASCII characters outside words a space.
_FOLDED = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Notice(NamedTuple):
    """Words that name a licence; ``edits`` characters may differ, but not in ``then``, which must follow."""

    label: str
    words: str
    edits: int = 0
    then: str = ""

    @property
    def length(self) -> int:
        return len(self.words) + len(self.then) + 2


#: Phrases that count only as written.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
#: Phrases and opening sentences of common licences. So few edits are allowed that one licence's name is not another's.
NOTICES = (
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 6),
    Notice("apache-2", "apache license version", 2, " 2"),
    Notice("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license", 6),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 6),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", 6),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 5),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
)


class Place(NamedTuple):
    """A notice in a text: code points from ``begin`` up to ``end``, its first word counted from 0, edits needed."""

    notice: int
    begin: int
    end: int
    word: int
    edits: int


class NoticeFinder:
    """Finds all places of some notices in texts."""

    def __init__(self, notices: Iterable[Notice]) -> None:
        self.notices = tuple(notices)
        self.patterns = [regex.compile(f"(?b)(?: {n.words}{'' if n.then else ' '}){{e<={n.edits}}}{n.then and n.then + ' '}")
                         for n in self.notices]
        self.verified = lru_cache(1 << 14)(self._verified)
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(self.notices):
            padded = f" {notice.words}{'' if notice.then else ' '}"
            cuts = [len(padded) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                seeds.setdefault(padded[begin:end], []).append((number, begin))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()

    def _verified(self, number: int, window: str) -> tuple[int, int, int] | None:
        """Begin and end of the notice's words in ``window``, with the fewest edits."""
        found = self.patterns[number].search(window)
        if found is None:
            return None
        words = found[0]
        begin = found.start() + len(words) - len(words.lstrip(" "))
        return begin, found.start() + len(words.rstrip(" ")), sum(found.fuzzy_counts)

    def places(self, text: bytes) -> tuple[int, list[Place]]:
        """The number of words of a UTF-8 text and where its notices are, in order.

        Where places of one notice overlap, the one with the fewest edits counts, then the first.
        """
        folded = re.sub(b"  +", b" ", b" %b " % text.translate(_FOLDED))
        n_words = folded.count(b" ") - 1
        spaced = folded.decode(errors="replace")
        windows = set()
        for last, (size, uses) in self.seeds.iter(spaced):
            for number, offset in uses:
                windows.add((number, last + 1 - size - offset))
        found: dict[int, set[tuple[int, int, int]]] = {}
        for number, start in windows:
            notice = self.notices[number]
            begin = max(0, start - notice.edits)
            hit = self.verified(number, spaced[begin:start + notice.length + notice.edits])
            if hit:
                found.setdefault(number, set()).add((hit[2], begin + hit[0], begin + hit[1]))
        chosen = sorted((begin, end, number, edits) for number, hits in found.items() for edits, begin, end in _apart(hits))
        return n_words, _in_text(text.decode(errors="replace"), spaced, chosen) if chosen else []


def _apart(hits: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of overlapping (edits, begin, end), those with the fewest edits, then the first."""
    clusters: list[list[tuple[int, int, int]]] = []
    reach = -1
    for hit in sorted(hits, key=lambda h: h[1:]):
        if hit[1] >= reach:
            clusters.append([])
        clusters[-1].append(hit)
        reach = max(reach, hit[2])
    kept = []
    for cluster in clusters:
        taken: list[tuple[int, int, int]] = []
        for hit in sorted(cluster):
            if all(hit[2] <= other[1] or hit[1] >= other[2] for other in taken):
                taken.append(hit)
        kept += taken
    return kept


def _in_text(text: str, spaced: str, chosen: list[tuple[int, int, int, int]]) -> list[Place]:
    """Places by their words in the original text; an edited place counts the words that it touches."""
    counted, at = 0, 0
    ranges = []
    for begin, end, number, edits in chosen:
        counted, at = counted + spaced.count(" ", at, begin + 1), begin + 1
        ranges.append((counted - 1, counted - 1 + spaced.count(" ", begin + 1, end), number, edits))
    wanted = {word for first, last, _, _ in ranges for word in (first, last)}
    spans = {}
    for word, match in enumerate(LICENSE_WORD.finditer(text)):
        if word in wanted:
            spans[word] = match.span()
            if len(spans) == len(wanted):
                break
    return [Place(number, spans[first][0], spans[last][1], first, edits) for first, last, number, edits in ranges]


def find_notices(df: DataFrame, keys: list[str], text: str, notices: Iterable[Notice] = PHRASES + NOTICES) -> DataFrame:
    """Per row: ``keys``, ``n_words`` and ``places``, an array of (notice, begin, end, word, edits) in order.

    ``notice`` counts ``notices`` from 0; ``begin`` and ``end`` are code points of the whole text. Null and empty texts
    have no words and no places; repeated rows each give a row; other columns are ignored.
    """
    notices = tuple(notices)
    shape = pa.struct([(name, pa.int64()) for name in Place._fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            found = [finder.places(value) for value in utf8(batch.column(len(keys)))]
            places = pa.array([[place._asdict() for place in p] for _, p in found], pa.list_(shape))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], pa.array([n for n, _ in found], pa.int64()), places],
                                             names=[*keys, "n_words", "places"])

    bound_batches(df.sparkSession)
    rows = df.select(*[F.col(f"`{name}`") for name in [*keys, text]])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:len(keys)])
    place = "struct<" + ", ".join(f"{name}: bigint" for name in Place._fields) + ">"
    return rows.mapInArrow(search, f"{fields}, n_words bigint, places array<{place}>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of phrases found exactly as written, ``labels`` of
    all notices. ``score`` says how closely the best place agrees with its notice: 1 less the share of edited
    characters, 0 without a place.
    """
    notices = PHRASES + NOTICES
    label = F.array(*[F.lit(n.label) for n in notices])
    length = F.array(*[F.lit(n.length) for n in notices])
    found = find_notices(documents(spark, root), ["doc_id"], "text", notices)
    base = F.filter("places", lambda p: p["notice"] < len(PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(label, p["notice"].cast("int"))))), ",")
    agreement = F.transform("places", lambda p: 1 - p["edits"] / F.get(length, p["notice"].cast("int")))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["word"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(agreement), F.lit(0.0)).alias("score"), "places")
