"""Corpus operators against brute force and round trips, on small made-up rows with odd cases among them."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import attention, chat, chunks, mixing, pieces, quality, repeats, secrets, simhash, warc

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak near the river bank"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, row string"


def rows_of(texts, spark):
    """Documents with a null and a repeated key, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no key here", None, None, 11, None, None), rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    words = PROSE.split()
    random = np.random.default_rng(3)
    found = [" ".join(random.choice(words, 120)) for _ in range(12)]
    return [*found, found[0], found[1] + " extra", "", None, " \n\t", "é" * 300, found[2] * 30]


@pytest.fixture
def stored(spark, texts, tmp_path):
    rows_of(texts, spark).repartition(3).write.parquet(str(tmp_path / "documents"))
    return spark.read.parquet(str(tmp_path / "documents"))


# ------------------------------------------------------------------ chat


def test_turns_read_back_with_control_strings(spark):
    # made-up turns that hold the template's own marks
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "a <\\| b <\\\\|im_end|> \\n"),
            (1, 2, None, None), (None, None, "odd\nrole\\n", ""), (2, 5, "assistant", "é🎉")]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "id long, turn long, role string, text string"), "id")
    formatted = chat.format_turns(turns)
    pieces_ = [r.asDict() for r in formatted.collect()]
    assert sorted(chat.parse_turn(p["formatted"]) for p in pieces_) == sorted((r or "", t or "") for _, _, r, t in rows)
    assert all(p["formatted"].count("<|im_end|>") == 1 for p in pieces_)
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    loss = "".join(t for i, _, r, t in rows if i == 1 and r == "assistant")
    assert (found[1].n_turns, found[1].loss_chars) == (3, len(loss))
    assert found[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(formatted.limit(0)).count() == 0


def test_layouts_are_told_apart_by_their_paths(spark):
    records = ['{"prompt": "p", "response": "r"}', '{"instruction": "i", "input": "", "output": "o"}',
               '{"messages": [{"role": "user", "content": "u"}, {"role": "assistant", "content": null}]}',
               '{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}', "[1]", None]
    df = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    got = {}
    for r in chat.record_turns(df, "id", "record").orderBy("conversation", "position").collect():
        got.setdefault(r.conversation, []).append((r.role, r.text))
    assert got == {0: [("user", "p"), ("assistant", "r")], 1: [("user", "i"), ("assistant", "o")],
                   2: [("user", "u"), ("assistant", "")], 3: [("user", "h"), ("assistant", "g")],
                   4: [("unmapped", "[1]")], 5: [("unmapped", "")]}
    table = spark.createDataFrame([(1, "i", "", "o")], "id long, instruction string, input string, output string")
    assert [(r.role, r.text) for r in chat.canonical_turns(table, "id").collect()] == [("user", "i"), ("assistant", "o")]


# ------------------------------------------------------------------ pieces


def test_ids_equal_the_library_and_offsets_cover_the_text(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoder = pieces.Encoder(model)
    for text in [t or "" for t in texts] + ["  a  ▁b ", "日本🎉\0x"]:
        raw = text.encode()
        ids, offsets = encoder.encode(raw)
        assert ids.tolist() == encoder.whole.encode(text)
        assert len(offsets) == len(ids) + 1 and offsets[-1] == len(raw) and (np.diff(offsets) >= 0).all()
        for i, a, b in zip(ids.tolist(), offsets[:-1], offsets[1:]):
            piece = encoder.whole.id_to_piece(i)
            if not piece.startswith("<0x") and a > 0 and "▁" not in text:
                assert raw[a:b].decode() == piece.replace("▁", " ")
    found = pieces.encode_texts(rows_of(texts, spark), "doc_id", "text", model)
    assert found.count() == len(texts) + 2


def test_character_map_finds_the_longest_prefix():
    import sentencepiece

    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    spec = pieces.sentencepiece_model_pb2.NormalizerSpec.FromString(normaliser.serialized_normalizer_spec())
    table = pieces.CharacterMap(spec.precompiled_charsmap)
    for text, want in (("ﬁ", "fi"), ("Ａ", "A"), ("ｶﾞ", "ガ"), ("㌢", "センチ")):
        length, replaced = table.longest_prefix(text.encode() + b"z", 0)
        assert (length, replaced.decode()) == (len(text.encode()), want)
    assert table.longest_prefix(b"z", 0)[0] == 0


# ------------------------------------------------------------------ simhash


def test_groups_equal_brute_force(spark, texts):
    df = rows_of(texts, spark)
    prints = [(r.doc_id, simhash.simhash((r.text or "").encode())) for r in df.collect()]
    groups = {i: {i} for i in range(len(prints))}
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= simhash.RADIUS and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for i in groups[b]:
                    groups[i] = groups[a]
    want = Counter((k, min(prints[i][0] for i in groups[n] if prints[i][0] is not None) if any(prints[i][0] is not None for i in groups[n]) else None)
                   for n, (k, _) in enumerate(prints))
    got = Counter((r.doc_id, r.component) for r in simhash.near_duplicates(df, "doc_id", "text").collect())
    assert got == want
    assert simhash.one_per_group(df, "doc_id", "text").count() == len({id(g) for g in groups.values()})
    assert simhash.near_duplicates(df.limit(0), "doc_id", "text").count() == 0


def test_bit_planes_find_all_close_pairs():
    random = np.random.default_rng(1)
    base = random.integers(0, 1 << 63, 40, np.uint64)
    near = base ^ (np.uint64(1) << random.integers(0, 63, 40).astype(np.uint64)) ^ (np.uint64(1) << random.integers(0, 63, 40).astype(np.uint64))
    values = np.concatenate([base, near, random.integers(0, 1 << 63, 120, np.uint64)])
    ends = np.where(np.arange(200) < 130, 130, 200)
    for radius in (1, 2, 3, 5):
        got = {(i, j) for a, b in simhash.close_pairs(values, ends, radius) for i, j in zip(a.tolist(), b.tolist())}
        assert got == {(i, j) for i in range(200) for j in range(i + 1, ends[i]) if int(values[i] ^ values[j]).bit_count() <= radius}


# ------------------------------------------------------------------ quality


def test_counts_equal_plain_python():
    for text in (PROSE, "a b c a b c\n\na b c\n x\n x", "# é é é é\n#", "", "one two"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [x for x in text.split("\n") if x.strip()]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert quality.measure(text.encode())[:5] == want


def test_cutoffs_reject_bad_and_keep_good(spark):
    random = np.random.default_rng(5)
    words = np.array([f"{a}{b}" for a in PROSE.split() for b in PROSE.split()])
    good = [" ".join(random.choice(words, 80)) for _ in range(1700)]
    bad = [t.replace(" ", "### ") for t in good[:100]]
    docs = spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(good + bad)], "doc_id long, text string, lang string, n_words long")
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(len(good + bad))], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert kept == set(range(len(good)))
    assert quality.keep_good(docs, labels.limit(0)).count() == len(good + bad)  # nothing is proven without labels
    assert quality.binomial_tail(2, 10, 0.3) == pytest.approx(0.3828, abs=1e-4)


def test_strata_without_labels_keep_what_others_reject(spark):
    random = np.random.default_rng(5)
    words = np.array([f"{a}{b}" for a in PROSE.split() for b in PROSE.split()])
    good = [" ".join(random.choice(words, 80)) for _ in range(1700)]
    marked = [t.replace(" ", "### ") for t in good[:100]]
    rows = [*((t, None) for t in good + marked), *((t, "xx") for t in marked)]  # only those without a language have labels
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1700)) for i in range(1800)], "doc_id long, quality int")
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == {*range(1700), *range(1800, 1900)}


# ------------------------------------------------------------------ chunks


def test_equal_texts_equal_fingerprints_and_insertions_stay_local():
    random = np.random.default_rng(2)
    text = bytes(random.integers(97, 123, 40_000, np.uint8))
    assert b"".join(text[a:b] for a, b in zip([0, *chunks.cuts(text)], chunks.cuts(text))) == text
    own, shifted = chunks.chunk_set(text), chunks.chunk_set(b"new start " + text)
    assert chunks.from_text(chunks.as_text(own)) == own
    assert chunks.containment(own, shifted) > 0.95 and chunks.containment(own, own) == 1
    assert 0.4 < chunks.containment(own, chunks.chunk_set(text[:20_000])) < 0.6
    assert chunks.containment({}, own) == 0 and chunks.containment({}, {}) == 1


# ------------------------------------------------------------------ mixing


def test_mix_meets_targets(spark):
    random = np.random.default_rng(4)
    rows = [(i, "w " * int(random.integers(1, 40)), [None, "a", "b", "c", "d"][int(i % 50 % 7 % 5)]) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "a")], "doc_id long, text string, source string")
    sizes, limits = mixing.mix(docs, "doc_id", "text", "source")
    targets = {r.source: r for r in limits.collect()}
    total = sum(r.source_size for r in targets.values())
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in targets.values())
    taken = Counter()
    for r in mixing.mixed_documents(spark, docs).collect():
        taken[r.source] += len((r.text or "").split())
    assert all(abs(taken[s] - r.target) <= 40 for s, r in targets.items())
    free = [(r.target / w) for (s, r), w in zip(sorted(targets.items(), key=lambda x: (x[0] is None, x[0])), (3, 1, 2, 3, 1))
            if r.target < 2 * r.source_size - 1e-6]
    assert max(free) == pytest.approx(min(free))
    assert mixing.mixed_documents(spark, docs.limit(0)).count() == 0


# ------------------------------------------------------------------ attention


def test_gradients_and_held_out_accuracy():
    random = np.random.default_rng(6)
    good = [" ".join(random.choice(PROSE.split(), 200)).encode() for _ in range(60)]
    bad = [t[:900] + t[900:].upper() for t in good]
    bags = [np.concatenate(list(attention.passage_features(t))) for t in good + bad]
    labels = np.array([1.0] * 60 + [0.0] * 60)
    model = attention.Model.start(random)
    starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
    features = np.concatenate(bags).astype(float)
    found = model.gradients(features, starts, labels)

    def loss():
        p = np.array([model.probability(t) for t in good + bad])
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, gradient in zip(("encode", "shift", "content", "gate", "weigh", "score", "bias"), found):
        value = getattr(model, name)
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value[at] += 1e-5
        above = loss()
        value[at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[at], rel=0.02, abs=1e-6), name
        value[at] += 1e-5
    fitted = attention.fit(bags[:50] + bags[60:110], np.concatenate([labels[:50], labels[60:110]]))
    assert min(map(fitted.probability, good[50:])) > max(map(fitted.probability, bad[50:]))
    assert 0 <= fitted.probability(b"") <= 1


# ------------------------------------------------------------------ repeats


def test_removed_bytes_equal_brute_force(spark, stored):
    rows = [(r.doc_id, (r.text or "").encode()) for r in stored.collect()]
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    want = Counter()
    for key, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        rest = bytes(b for b, g in zip(text, gone) if not g)
        want[key, len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), rest] += 1
    cleaned = repeats.remove_repeats(stored, "doc_id", "text")
    spark.conf.set("spark.sql.files.minPartitionNum", 1)  # the last scan splits the files otherwise, as with fewer cores
    try:
        got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cleaned.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert got == want


def test_rows_from_one_place_in_a_file_get_numbers_of_their_own(stored):
    twice = stored.select(F.explode(F.array(F.lit(7), F.lit(8))).alias("n"), "text")
    for df in (stored.select(F.col("doc_id").alias("n"), "text"), twice):
        assert repeats._rows(df, "n", "text").select("row").distinct().count() == df.count()


# ------------------------------------------------------------------ secrets


def _der(tag, *parts):
    body = b"".join(parts)
    size = len(body).to_bytes(2) if len(body) > 127 else bytes([len(body)])
    return bytes([tag]) + (b"\x82" if len(body) > 127 else b"") + size + body


def test_keys_and_tokens_are_confirmed_by_structure(spark):
    # made-up keys and tokens: random numbers in the right structure
    number = _der(2, bytes(range(1, 120)))
    key = _der(0x30, _der(2, b"\0"), *[number] * 8)
    encoded = base64.b64encode(key).decode()
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":1}', b"sign"))
    broken = base64.b64encode(key[:-5]).decode()
    kinds = lambda text: [secrets.KINDS[k] for _, k, _ in secrets.find_secrets(text.encode())]
    assert kinds(f"é {encoded} é") == ["private_key"] and "private_key" in kinds(f"({key.hex().upper()})")
    assert kinds(f"see {token} there") == ["signed_token"]
    assert kinds(f"{broken} eyJhIjoxfQ.eyJhIjoxfQ.abc") == []
    text = "é Password = 'abc123' AKIA" + "A" * 16 + " " + "0a" * 12
    df = spark.createDataFrame([(1, text, 9), (None, None, None)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.secrets] for r in secrets.scan(df, "doc_id", "text").collect()}
    assert found == {1: [("assign", "Password = 'abc123"), ("access", "AKIA" + "A" * 16), ("hex", "0a" * 12)], None: []}
    clean = {r.doc_id: (r.text, r.n_chars) for r in secrets.redact_column(df, "text", "n_chars").collect()}
    assert clean == {1: ("é [assign]' [access] [hex]", 26), None: (None, None)}


def test_keys_of_every_length_are_found():
    # made-up keys: a secret number of zeros, then the name of a curve
    curve = _der(0xA0, _der(6, b"+\x81\4\0\x1c"))
    starts = []
    for size in range(16, 136, 4):
        encoded = base64.b64encode(_der(0x30, _der(2, b"\1"), _der(4, bytes(size)), curve))
        starts.append(encoded[:2].decode())
        assert secrets.find_secrets(b"a key: " + encoded) == [(7, secrets.KINDS.index("private_key"), 7 + len(encoded))], size
    assert sorted(set(starts)) == ["MB", "MC", "MD", "ME", "MF", "MG", "MH", "MI"]


def test_keys_end_where_their_own_length_says():
    # made-up keys: bytes in the structure of an Ed25519, an RSA and an OpenSSH key
    short = base64.b64encode(_der(0x30, _der(2, b"\0"), _der(0x30, _der(6, b"+ep")), _der(4, _der(4, bytes(32))))).decode()
    long = base64.b64encode(_der(0x30, _der(2, b"\0"), *[_der(2, bytes(range(1, 120)))] * 8)).decode()
    fields = [len(x).to_bytes(4) + x for x in (b"none", b"none", b"", b"public" * 9, b"private" * 10)]
    ssh = base64.b64encode(b"".join([secrets.OPENSSH, *fields[:3], b"\0\0\0\1", *fields[3:]])).decode()
    assert len(short) == 64 and "=" not in short + ssh
    found = lambda text: [text[a:b] for a, kind, b in secrets.find_secrets(text.encode()) if secrets.KINDS[kind] == "private_key"]
    for key in (short, long, ssh):
        assert found(f"{key}\nand text follows") == [key]
        assert found(f"{key}\n{short}\n{key}\r\nx") == [key, short, key]
        for line_break in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    "):
            lines = line_break.join(key[i:i + 64] for i in range(0, len(key), 64))
            assert found(f"-----BEGIN KEY-----{line_break}{lines}{line_break}-----END KEY-----{line_break}") == [lines]
    assert found(long[:-8] + "\nand text follows") == []


# ------------------------------------------------------------------ archives


def test_archives_read_back_through_the_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    long = "ü" * 700
    pages = [(i, f"http://a{i % 5}.example.org/p{i % 11}?q=é", long if i % 4 == 0 else f"<p>{i}</p>\r\n\r\n") for i in range(60)]
    pages += [(60, None, None), (None, "not a url\n[", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives, blocks = str(tmp_path / "archives"), str(tmp_path / "blocks")
    index = warc.write_index(warc.write_archives(df, archives), blocks)
    found = warc.read_records(warc.lookup(index, df), archives).collect()
    assert len(found) == len(pages)
    by_page = {r.page_id: r for r in found}
    for page_id, _, html in pages:
        r, raw = by_page[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        revisit = html == long and page_id != 56
        assert (r.record_type, r.refers_to) == (("revisit", 56) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == raw
    one = spark.createDataFrame([(pages[3][1],), ("http://nowhere.example/",)], "url string")
    assert {r.page_id for r in warc.lookup(index, one).collect()} == {p for p, u, _ in pages if u == pages[3][1]}
