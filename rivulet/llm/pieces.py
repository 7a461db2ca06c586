"""SentencePiece encoding that keeps offsets, and decoding.

A text is first normalised with the model's compiled character map: at each byte the longest known prefix is
replaced, and every normalised byte records the source byte it came from. The normalised text is then cut into
pieces, and each piece is projected through that record to the bytes of the original text it stands for.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from rivulet.llm.text import bound_batches, documents, utf8

SPACE = "▁"
#: Tokens in one Arrow batch that a task returns.
TOKENS_PER_BATCH = 2_000_000


class CharacterMap:
    """A model's compiled character map: a double-array trie over UTF-8 prefixes, then their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest mapped prefix of ``text[at:]``; length 0 if there is none."""
        if not self.units:
            return 0, b""
        found, value = 0, 0
        node = self._children(0)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found, value = i + 1 - at, self.units[node] & 0x7FFFFFFF
        return found, self.replacements[value:self.replacements.index(b"\0", value)] if found else b""

    def _children(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class Encoder:
    """A model with its normaliser apart from its segmentation."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        marks = np.array([p.piece.count(SPACE) for p in proto.pieces])
        self.source_lengths = (self.lengths - (len(SPACE.encode()) - 1) * marks).astype(np.int32)
        self.one_to_one = (not self.map.units and not self.suffix and self.spec.escape_whitespaces
                           and self.spec.add_dummy_prefix and not self.spec.remove_extra_whitespaces)
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN), -1)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        # the same pieces behind a normaliser that changes nothing
        plain = sentencepiece_model_pb2.ModelProto.FromString(model)
        plain.normalizer_spec.precompiled_charsmap = b""
        plain.normalizer_spec.add_dummy_prefix = False
        plain.normalizer_spec.remove_extra_whitespaces = False
        plain.normalizer_spec.escape_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the offset of the source byte."""
        spec, mark = self.spec, SPACE.encode()
        space = mark if spec.escape_whitespaces else b" "
        if not self.map.units and not spec.remove_extra_whitespaces and not self.suffix:
            return self._spaced(text, space)
        out, source, at = [], [], 0
        while at < len(text):
            length, replaced = self.map.longest_prefix(text, at)
            if not length:
                length = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                replaced = text[at:at + length]
            for k in range(len(replaced)):
                out.append(replaced[k])
                source.append(at)
            at += length
        return self._trimmed(bytes(out), source, len(text), space)

    def _spaced(self, text: bytes, space: bytes) -> tuple[bytes, np.ndarray]:
        raw = np.frombuffer(text, np.uint8)
        times = np.where(raw == 32, len(space), 1)
        source = np.repeat(np.arange(len(raw)), times)
        prefix = space if self.spec.add_dummy_prefix and text else b""
        return (prefix + text.replace(b" ", space),
                np.concatenate([np.zeros(len(prefix), np.int64), source, [len(raw)]]))

    def _trimmed(self, text: bytes, source: list[int], end: int, space: bytes) -> tuple[bytes, np.ndarray]:
        """Spaces collapsed and marked as the model asks for."""
        spec, out, at = self.spec, bytearray(), []
        first, last = 0, len(text)
        if spec.remove_extra_whitespaces:
            first = len(text) - len(text.lstrip(b" "))
            last = max(first, len(text.rstrip(b" ")))
            end = source[last] if last < len(text) else end
        if first == last:
            return b"", np.array([end])
        if spec.add_dummy_prefix and not self.suffix:
            out += space
            at += [source[first]] * len(space)
        for i in range(first, last):
            if text[i] != 32:
                out.append(text[i])
                at.append(source[i])
            elif not (spec.remove_extra_whitespaces and text[i - 1] == 32):
                out += space
                at += [source[i]] * len(space)
        if spec.add_dummy_prefix and self.suffix:
            out += space
            at += [end] * len(space)
        return bytes(out), np.array([*at, end])

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and offsets with one more entry: piece i stands for the bytes offsets[i] to offsets[i + 1]."""
        if self.one_to_one and SPACE.encode() not in text:
            normal = (SPACE + text.decode().replace(" ", SPACE)) if text else ""
            ids = self.segmenter.encode_as_numpy(normal)
            if not (ids == self.unknown).any():
                # only spaces change their length here, so each piece's source length is known beforehand
                edges = np.zeros(len(ids) + 1, np.int32)
                np.cumsum(self.source_lengths[ids], out=edges[1:])
                return ids, np.maximum(edges - 1, 0)  # the added first space has no source
        normal, source = self.normalise(text)
        ids = self.segmenter.encode_as_numpy(normal.decode())
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():
            pieces = self.segmenter.encode(normal.decode(), out_type=str)
            lengths = np.where(ids == self.unknown, [len(p.encode()) for p in pieces], lengths)
        edges = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(lengths, out=edges[1:])
        return ids, source[edges].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.whole.decode(ids)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The model file's bytes, through Spark's own file access."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def encode_texts(df: DataFrame, key: str, text: str, model: bytes) -> DataFrame:
    """Rows (key, ids, offsets, decoded), one for each row of ``df``.

    ``ids`` equal those of the sentencepiece library without begin or end ids. ``offsets`` has one entry more than
    ``ids``: piece i stands for the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]`` of the text. ``decoded``
    is the library's decoding of the ids. Whole texts are encoded; a null text counts as empty and gives no ids.
    Null and repeated keys and further columns do no harm. The model (under a few MB) goes to each task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            first, held, size = 0, [], 0
            texts = utf8(batch.column(1))
            for i, value in enumerate(texts):
                ids, offsets = encoder.encode(value)
                held.append((ids, offsets, encoder.decode(ids)))
                size += len(ids)
                if size >= TOKENS_PER_BATCH or i + 1 == len(texts):
                    yield _encoded(batch.column(0).slice(first, len(held)), held, key)
                    first, held, size = i + 1, [], 0

    bound_batches(df.sparkSession)
    numbers = T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("ids", numbers),
                           T.StructField("offsets", numbers), T.StructField("decoded", T.StringType())])
    return df.select(key, text).mapInArrow(encode, schema)


def _encoded(keys: pa.Array, rows: list[tuple], key: str) -> pa.RecordBatch:
    ids, offsets, decoded = zip(*rows)
    return pa.RecordBatch.from_arrays([keys, _lists(ids), _lists(offsets), pa.array(decoded, pa.string())],
                                      names=[key, "ids", "offsets", "decoded"])


def _lists(values: tuple[np.ndarray, ...]) -> pa.ListArray:
    edges = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=edges[1:])
    kind = pa.list_(pa.field("element", pa.int32(), False))
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(values).astype(np.int32)), type=kind)


def default_model() -> str:
    """Path of the model ``piece_bpe_32k.model`` in the folder that the variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_digests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per document: token count, digests of its ids and of its decoded text, and the bytes its pieces cover."""
    model = read_model(spark, model_path or default_model())
    tokens = encode_texts(documents(spark, root), "doc_id", "text", model)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).cast("long").alias("covered_bytes"))
