"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions and labels every position
with a language; a document's probabilities are the mean over all its positions.
It is small enough to be trained in numpy, by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.words import LOWER, slices, text_bytes
from tidewater.sources.tables import read_table

HIDDEN = 8
WINDOW = 96
BLOCK = 1024
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """One gated recurrent layer; its input is a byte, so the input weights are a table."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.table = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.inner = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """States of all steps, ``(step, window, hidden)``, and what backpropagation needs."""
        h, size = np.zeros((windows.shape[1], self.hidden), np.float32), self.hidden
        states, kept = np.empty((*windows.shape, size), np.float32), []
        for step, symbols in enumerate(windows):
            x, u = self.table[symbols], h @ self.inner
            gates = sigmoid(x[:, :2 * size] + u[:, :2 * size])
            reset, update = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size:] + reset * u[:, 2 * size:])
            kept.append((h, u[:, 2 * size:], reset, update, new))
            h = new + update * (h - new)
            states[step] = h
        return states, kept

    def backward(self, windows: np.ndarray, kept: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the table and the inner weights, given those of the states."""
        size, carried = self.hidden, np.zeros_like(errors[0])
        inner, inputs = np.zeros_like(self.inner), np.empty((*windows.shape, 3 * size), np.float32)
        for step in range(len(windows) - 1, -1, -1):
            h, u, reset, update, new = kept[step]
            total = carried + errors[step]
            d_new = total * (1 - update) * (1 - new**2)
            d_update = total * (h - new) * update * (1 - update)
            d_reset = d_new * u * reset * (1 - reset)
            inputs[step] = np.concatenate([d_reset, d_update, d_new], 1)
            through = np.concatenate([d_reset, d_update, d_new * reset], 1)
            inner += h.T @ through
            carried = total * update + through @ self.inner.T
        seen = np.zeros((256, windows.size), np.float32)
        seen[windows.ravel(), np.arange(windows.size)] = 1
        return [seen @ inputs.reshape(-1, 3 * size), inner]


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Direction
    back: Direction
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities at every position, ``(step, window, language)``."""
        return self._run(windows)[0]

    def _run(self, windows: np.ndarray):
        ahead, kept_ahead = self.ahead.forward(windows)
        back, kept_back = self.back.forward(windows[::-1])
        both = np.concatenate([ahead, back[::-1]], 2)
        scores = both @ self.output + self.bias
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return scores / scores.sum(2, keepdims=True), both, kept_ahead, kept_back

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions and its gradients."""
        found, both, kept_ahead, kept_back = self._run(windows)
        truth = np.eye(len(self.languages), dtype=np.float32)[labels]
        loss = -np.log(np.maximum((found * truth).sum(2), 1e-9)).mean()
        errors = (found - truth) / windows.size
        flat = errors.reshape(-1, errors.shape[2])
        states = errors @ self.output.T
        size = self.ahead.hidden
        return float(loss), [*self.ahead.backward(windows, kept_ahead, states[:, :, :size]),
                             *self.back.backward(windows[::-1], kept_back, states[::-1, :, size:]),
                             both.reshape(-1, both.shape[2]).T @ flat, flat.sum(0)]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.ahead.table, self.ahead.inner, self.back.table, self.back.inner, self.output, self.bias]


def new_model(languages: list[str], hidden: int = HIDDEN, seed: int = 3) -> LanguageModel:
    rng = np.random.default_rng(seed)
    return LanguageModel(languages, Direction(rng, hidden), Direction(rng, hidden),
                         rng.normal(0, 0.3, (2 * hidden, len(languages))).astype(np.float32),
                         np.zeros(len(languages), np.float32))


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 220, batch: int = 160,
          rate: float = 0.02, seed: int = 3) -> LanguageModel:
    """Fit to ``(window, byte)`` windows, drawing every language equally often."""
    model, rng = new_model(languages, seed=seed), np.random.default_rng(seed)
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(languages), batch)
        rows = np.array([rng.choice(by_language[i]) for i in chosen])
        _, gradients = model.gradients(windows[rows].T, labels[rows])
        for w, g, a, b in zip(model.weights, gradients, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= rate * (1 - step / (steps + 1)) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return model


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in windows (A-Z lower-cased, the last of a text padded
    with spaces), how many bytes of each are text, and each text's first window."""
    data, at = text_bytes(texts)
    counts = -(-np.diff(at) // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    start = np.repeat(at[:-1], counts) + (np.arange(first[-1]) - np.repeat(first[:-1], counts)) * WINDOW
    length = np.minimum(np.repeat(at[1:], counts) - start, WINDOW)
    padded = np.append(LOWER[data], np.full(WINDOW, 32, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start] if len(start) else np.zeros((0, WINDOW), np.uint8)
    return np.where(np.arange(WINDOW) < length[:, None], windows, np.uint8(32)), length, first


def sample_windows(docs: DataFrame, text: str, label: str, per_label: int, per_text: int = 4) -> tuple[np.ndarray, list[str]]:
    """Windows from at most ``per_label`` texts of each label, ``per_text`` from each.

    The different texts of each label are counted first, so that only about twice as
    many as are wanted are gathered and ranked, however large the corpus is.
    """
    texts = docs.select(F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(text).alias("order")).where(
        F.col("label").isNotNull() & has_letter(F.col("text")))
    # One row per label, as many as the model has outputs.
    counts = F.broadcast(texts.groupBy("label").agg(F.approx_count_distinct("order").alias("texts")))
    share = F.shiftrightunsigned("order", 1) / F.lit(2.0**63)
    near = texts.join(counts, "label").where(share * F.col("texts") <= 2 * per_label)
    chosen = near.groupBy("label", "order").agg(F.min("text").alias("text")).withColumn("n", F.row_number().over(
        Window.partitionBy("label").orderBy("order"))).where(F.col("n") <= per_label)

    def draw(batches):
        rng = np.random.default_rng(5)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                windows, length, first = cut_windows(batch["text"].slice(start, stop - start))
                rows = [int(x) for a, b in zip(first[:-1], first[1:]) for x in rng.permutation(np.arange(a, b))[:per_text]]
                owner = np.searchsorted(first, rows, side="right") - 1 + start
                yield pa.RecordBatch.from_arrays([pa.array([windows[r].tobytes() for r in rows], pa.binary()),
                                                  batch["label"].take(pa.array(owner, pa.int64()))], ["window", "label"])

    found = chosen.select("text", "label").mapInArrow(draw, "window binary, label string").toArrow()
    raw = np.frombuffer(b"".join(found["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return raw, found["label"].to_pylist()


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  per_language: int = 500) -> LanguageModel | None:
    """A model trained on at most ``per_language`` labelled texts of each language;
    None when no row has both a label and a letter."""
    windows, names = sample_windows(docs, text_column, lang_column, per_language)
    if not names:
        return None
    languages = sorted(set(names))
    order = sorted(range(len(names)), key=lambda i: (names[i], windows[i].tobytes()))
    return train(windows[order], np.array([languages.index(names[i]) for i in order]), languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the pooled probability of that language.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text
    without a model. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def label(texts: pa.Array) -> tuple[list[str], list[float]]:
        windows, length, first = cut_windows(texts)
        pooled = np.zeros((len(windows) + 1, len(model.languages)))
        for a in range(0, len(windows), BLOCK):
            found = model.probabilities(np.ascontiguousarray(windows[a:a + BLOCK].T))
            found *= (np.arange(WINDOW)[:, None] < length[a:a + BLOCK])[:, :, None]
            pooled[a + 1:a + 1 + found.shape[1]] = found.sum(0)
        pooled = np.cumsum(pooled, 0)
        pooled = pooled[first[1:]] - pooled[first[:-1]]
        share = pooled / np.maximum(pooled.sum(1, keepdims=True), 1)
        best = share.argmax(1)
        return [model.languages[i] for i in best], np.minimum(share[np.arange(len(best)), best], 1).tolist()

    def predict(batches):
        for batch in batches:
            for start, stop in slices(batch[text_column]):
                part = batch.slice(start, stop - start)
                names, scores = label(part[text_column]) if model else ([UNKNOWN] * len(part), [0.0] * len(part))
                yield part.append_column("lang_pred", pa.array(names, pa.string())).append_column(
                    "score", pa.array(scores, pa.float64()))

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    found, known = docs.mapInArrow(predict, schema), has_letter(F.col(text_column))
    return found.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(known, F.col("score")).otherwise(0.0)})


def run_language_id(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
