"""Document quality from supervised subword embeddings.

Words, pairs of words and short byte sequences are hashed to rows of one table of
vectors. A document is the mean of its vectors, each of these kinds counting alike,
and a softmax layer turns it into class probabilities. Vectors and layer are trained
together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.words import ODD, slices, text_bytes, word_hashes
from tidewater.sources.tables import read_table

BUCKETS = 1 << 15
BYTE_GRAMS = (3, 5)
KINDS = 2 + len(BYTE_GRAMS)
REPEATED = 0


@dataclass
class QualityModel:
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the second class for every text.

        The softmax is linear in the mean vector, so each table row first becomes
        its own share of the difference between the two classes.
        """
        share = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        total = np.zeros(len(texts))
        for rows, first, last in features(texts):
            running = np.concatenate([[0.0], np.cumsum(share[rows], dtype=np.float64)])
            total += (running[last] - running[first]) / np.maximum(last - first, 1) / KINDS
        return 1 / (1 + np.exp(-(total + self.bias[1] - self.bias[0])))


def features(texts: pa.Array):
    """For each kind of feature: table rows in text order, and where the features of
    each text begin and end. Features never span two texts. Any word that follows
    itself gives the same pair, so repetition is learned from all words at once."""
    hashes, at = word_hashes(texts)
    yield (hashes >> np.uint64(49)).astype(np.int64), at[:-1], at[1:]
    pairs = (hashes[:-1] * ODD[0] + hashes[1:] * ODD[1]) >> np.uint64(49)
    pairs[hashes[:-1] == hashes[1:]] = REPEATED
    yield pairs.astype(np.int64), np.minimum(at[:-1], len(pairs)), np.clip(at[1:] - 1, np.minimum(at[:-1], len(pairs)), None)
    data, at = text_bytes(texts)
    for size in BYTE_GRAMS:
        count = max(0, len(data) - size + 1)
        key = np.full(count, size, np.uint64)
        for i in range(size):
            key = (key << np.uint64(8)) | data[i:count + i]
        first = np.minimum(at[:-1], count)
        yield ((key * ODD[2]) >> np.uint64(49)).astype(np.int64), first, np.clip(at[1:] - size + 1, first, None)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dims: int = 8, epochs: int = 12,
          rate: float = 0.15, seed: int = 11) -> QualityModel:
    """Fit to documents given as table rows and the share of features in each."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims))
    output, bias = np.zeros((dims, 2)), np.zeros(2)
    past = [np.full(BUCKETS, 1e-8), np.full(output.shape, 1e-8), np.full(2, 1e-8)]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            own, share = rows[i]
            mean = share @ vectors[own]
            found = mean @ output + bias
            found = np.exp(found - found.max())
            error = found / found.sum()
            error[labels[i]] -= 1
            pull = output @ error
            past[0][own] += share**2 * (pull @ pull)
            past[1] += np.outer(mean, error)**2
            past[2] += error**2
            vectors[own] -= (step * share / np.sqrt(past[0][own]))[:, None] * pull
            output -= step * np.outer(mean, error) / np.sqrt(past[1])
            bias -= step * error / np.sqrt(past[2])
    return QualityModel(vectors, output, bias)


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id",
                text_column: str = "text", sample: int = 3000) -> QualityModel | None:
    """A model trained on at most ``sample`` labelled documents, chosen by a hash of
    the id; None when no document has a label of 0 or 1."""
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).distinct()
    chosen = chosen.join(docs.select(F.col(id_column).alias("id")).distinct(), "id").orderBy(
        F.xxhash64("id"), "label").limit(sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches):
        for batch in batches:
            for start, stop in ((i, i + 1) for i in range(len(batch))):
                found = np.zeros(BUCKETS)
                for rows, first, last in features(batch["text"].slice(start, stop - start)):
                    found += np.bincount(rows[first[0]:last[0]], minlength=BUCKETS) / max(1, last[0] - first[0]) / KINDS
                own = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, 1), batch["label"].slice(start, 1),
                     pa.array([own.astype(np.uint16).tobytes()]), pa.array([found[own].astype(np.float32).tobytes()])],
                    ["id", "label", "own", "share"])

    found = texts.select("id", "label", "text").mapInArrow(
        count, T.StructType([texts.schema["id"], T.StructField("label", T.IntegerType()),
                             T.StructField("own", T.BinaryType()), T.StructField("share", T.BinaryType())])).toArrow()
    if not len(found):
        return None
    found = found.sort_by([("id", "ascending"), ("label", "ascending"), ("own", "ascending")])
    rows = [(np.frombuffer(a, np.uint16).astype(np.int64), np.frombuffer(b, np.float32).astype(np.float64))
            for a, b in zip(found["own"].to_pylist(), found["share"].to_pylist())]
    return train(rows, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel | None, text_column: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, replacing a column of that name. A NULL or empty
    text gets the model's bias, and without a model every score is 0.5."""
    docs = docs.drop("score")

    def score(batches):
        for batch in batches:
            for start, stop in slices(batch[text_column]):
                part = batch.slice(start, stop - start)
                scores = model.scores(part[text_column]) if model else np.full(len(part), 0.5)
                yield part.append_column("score", pa.array(scores, pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def run_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit_quality(docs.where(~F.col("held_out")), read_table(spark, tables, "labels"), "quality")
    return score_quality(docs, model).select("doc_id", "held_out", "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))
