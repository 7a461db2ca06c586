"""Quality classifier by attention over a document's passages.

A document is a bag of passages of which only its label is known. Every passage is encoded, a gated attention gives
each a weight, and the weighted sum of the encodings is scored. Weights and encoder are learned together from the
documents' labels, so a few bad passages can decide about a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text import bound_batches, documents, utf8
from rivulet.session import read_table

#: Bytes of a passage; the last one of a text may be shorter.
PASSAGE = 512
#: Passages encoded at a time.
PASSAGES_AT_ONCE = 2048
#: Buckets of pairs of neighbouring bytes, whose concentration shows repetition.
PAIRS = 1024
FEATURES = 256 + 2
ENCODING, GATES = 24, 12

#: Labelled documents the model is fitted on at most, each of at most so many bytes. This bounds what is trained on
#: Spark's driver; every document is scored whole.
SAMPLE, SAMPLE_BYTES = 4000, 32 << 10
EPOCHS, BATCH, RATE, DECAY = 40, 256, 0.01, 1e-4
#: Documents with this remainder of crc32(id) by ``FOLDS`` are held out.
FOLDS, HELD_OUT = 5, 0
#: Score from which a document is predicted to be good.
GOOD = 0.3


def passage_features(text: bytes) -> Iterator[np.ndarray]:
    """Features of the text's passages, some passages at a time; an empty text has one passage of zeros.

    They are the square roots of the bytes' shares, and how concentrated bytes and pairs of bytes are.
    """
    if not text:
        yield np.zeros((1, FEATURES), np.float32)
    step = PASSAGE * PASSAGES_AT_ONCE
    for begin in range(0, len(text), step):
        raw = np.frombuffer(text, np.uint8, min(step, len(text) - begin), begin).astype(np.int32)
        passage = np.arange(len(raw), dtype=np.int32) // PASSAGE
        n = int(passage[-1]) + 1
        single = np.bincount(passage * 256 + raw, minlength=n * 256).reshape(n, 256)
        pairs = (raw[:-1] * 37 + raw[1:]) % PAIRS
        double = np.bincount(passage[1:] * PAIRS + pairs, minlength=n * PAIRS).reshape(n, PAIRS)
        shares = single / single.sum(axis=1, keepdims=True)
        double = double / np.maximum(double.sum(axis=1, keepdims=True), 1)
        yield np.column_stack([np.sqrt(shares), (shares ** 2).sum(axis=1), np.sqrt((double ** 2).sum(axis=1))]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Encoder, attention gates and scorer."""

    encode: np.ndarray
    shift: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, random: np.random.Generator) -> Model:
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float64)
        return cls(draw(FEATURES, ENCODING), np.zeros(ENCODING), draw(ENCODING, GATES), draw(ENCODING, GATES), draw(GATES),
                   draw(ENCODING), np.zeros(1))

    def attend(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encodings and attention logits of passages."""
        encoded = np.tanh(features @ self.encode + self.shift)
        return encoded, (np.tanh(encoded @ self.content) * _sigmoid(encoded @ self.gate)) @ self.weigh

    def probability(self, text: bytes) -> float:
        """Probability that a text is good. Parts are added up as they come, so long texts need no more memory."""
        total, weights, highest = np.zeros(ENCODING), 0.0, -np.inf
        for features in passage_features(text):
            encoded, logits = self.attend(features)
            top = max(highest, logits.max())
            part, before = np.exp(logits - top), np.exp(highest - top)
            total, weights, highest = total * before + part @ encoded, weights * before + part.sum(), top
        return float(_sigmoid(total / weights @ self.score + self.bias)[0])

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss; document i has the passages from ``starts[i]`` up to the next start."""
        encoded = np.tanh(features @ self.encode + self.shift)
        content, gate = np.tanh(encoded @ self.content), _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.weigh
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
        weights = np.exp(logits - np.maximum.reduceat(logits, starts)[of])
        weights /= np.add.reduceat(weights, starts)[of]
        pooled = np.add.reduceat(weights[:, None] * encoded, starts)
        error = (_sigmoid(pooled @ self.score + self.bias) - labels) / len(labels)
        to_pooled = (error[:, None] * self.score)[of]
        pull = (to_pooled * encoded).sum(axis=1)
        to_logits = weights * (pull - np.add.reduceat(weights * pull, starts)[of])
        to_gated = to_logits[:, None] * self.weigh
        to_content, to_gate = to_gated * gate * (1 - content ** 2), to_gated * content * gate * (1 - gate)
        to_encoded = weights[:, None] * to_pooled + to_content @ self.content.T + to_gate @ self.gate.T
        to_encoded *= 1 - encoded ** 2
        return [features.T @ to_encoded, to_encoded.sum(axis=0), encoded.T @ to_content, encoded.T @ to_gate,
                (content * gate).T @ to_logits, pooled.T @ error, error.sum(keepdims=True)]


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Model:
    """A model learned from the passage features and the label, 0 or 1, of each document."""
    random = np.random.default_rng(seed)
    model = Model.start(random)
    names = [f.name for f in fields(Model)]
    first, second, step = [0.0] * len(names), [0.0] * len(names), 0
    for _ in range(EPOCHS if len(bags) else 0):
        order = random.permutation(len(bags))
        for begin in range(0, len(order), BATCH):
            chosen = order[begin:begin + BATCH]
            starts = np.cumsum([0] + [len(bags[i]) for i in chosen[:-1]])
            found = model.gradients(np.concatenate([bags[i] for i in chosen]), starts, labels[chosen])
            step += 1
            for k, (name, gradient) in enumerate(zip(names, found)):
                value = getattr(model, name)
                gradient = gradient + DECAY * value
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient ** 2
                change = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                setattr(model, name, value - RATE * change)
    return model


def train(df: DataFrame, key: str, text: str, labels: DataFrame, label: str) -> Model:
    """A model fitted on a bounded sample of labelled documents outside the held-out fold.

    ``labels`` has the columns ``key`` and ``label`` (0 or 1). The sample is the ``SAMPLE`` labelled keys with the
    smallest hashes, so that reruns agree. Without usable labels the model scores every text alike.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [np.concatenate(list(passage_features(t))).tobytes() for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.binary())], names=["label", "bag"])

    bound_batches(df.sparkSession)
    usable = labels.where(F.col(label).isin(0, 1) & (fold(key) != HELD_OUT)).groupBy(key).agg(F.max(label).alias("_label"))
    sample = usable.orderBy(F.xxhash64(key), key).limit(SAMPLE).select(F.col(key).alias("_of"), "_label")
    chosen = df.select(key, text).where(F.octet_length(F.coalesce(text, F.lit(""))) <= SAMPLE_BYTES)
    chosen = chosen.join(F.broadcast(sample), F.col(key) == F.col("_of")).dropDuplicates([key])  # at most SAMPLE rows
    rows = chosen.orderBy(key).select(F.col("_label").cast("double"), text).mapInArrow(encode, "label double, bag binary").collect()
    bags = [np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r.label for r in rows]))


def fold(key: str):
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS


def score(df: DataFrame, key: str, text: str, model: Model) -> DataFrame:
    """Rows (key, score), one for each row of ``df``; null texts count as empty and are scored too."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.probability(t) for t in utf8(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[key, "score"])

    bound_batches(df.sparkSession)
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("score", T.DoubleType())])
    return df.select(key, text).mapInArrow(rate, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, whether it was held out from training, and the prediction."""
    docs = documents(spark, root)
    model = train(docs, "doc_id", "text", read_table(spark, root, "labels"), "quality")
    held_out = F.coalesce(fold("doc_id") == HELD_OUT, F.lit(False))
    return score(docs, "doc_id", "text", model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
