"""Quality rules from labelled lines.

A linear-chain conditional random field sees every line of a text in order and marks
it as content or boilerplate: what a line looks like counts, and so does its
neighbour's mark. The Viterbi algorithm finds the best sequence of marks, and a text
stays if enough of its words are in content lines. Plain counts per text come first
and reject texts that are too short or repeat themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.words import ODD, SPACE, mix, slices, text_bytes, words
from tidewater.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 64
TRAITS = ("always", "letters", "digits", "symbols", "exclamations", "markup", "capitals", "repeated word", "repeated line",
          "up to two words", "up to seven words", "sentence end", "long words", "short words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


LETTERS = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
CAPITALS, DIGITS = byte_class(bytes(range(65, 91))), byte_class(b"0123456789")
MARKUP, ENDS = byte_class(b"/@=_{}[]\\"), byte_class(b".!?:;\"')")


@dataclass
class Lines:
    """The lines with a word of several texts: the text each belongs to, its number
    there, its words, and its traits (see TRAITS) from 0 to 1."""
    text: np.ndarray
    number: np.ndarray
    words: np.ndarray
    traits: np.ndarray


def read_lines(texts: pa.Array) -> tuple[Lines, dict[str, np.ndarray]]:
    """Lines, and the counts per text that COUNTS names. Words are compared as
    written; lines end at line feeds; a NULL text has neither."""
    data, text_at = text_bytes(texts)
    codes, distinct, word_at = words(texts, lower=False)
    solid = ~SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = text_at[:-1][text_at[:-1] < len(data)]
    first[inner] = solid[inner]

    breaks = np.flatnonzero(data == 10)
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(text_at, breaks, "right") - 1])
    start = np.concatenate([text_at[:-1], breaks + 1])
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    last = np.append(owner[1:] != owner[:-1], True)
    stop = np.where(last, text_at[owner + 1], np.append(start[1:] - 1, 0))

    def count(marks: np.ndarray, begin: np.ndarray = start, end: np.ndarray = stop) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return running[end] - running[begin]

    size = count(first)
    whole = data[data != 10]
    bounds = np.append(start - np.searchsorted(breaks, start), len(whole))
    lines = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(whole)])
    same = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    full = np.flatnonzero(size > 0)
    again = np.ones(len(start), bool)
    again[full[np.unique(np.stack([owner[full], same[full]]), axis=1, return_index=True)[1]]] = False
    again[size == 0] = False

    text_of_word = np.repeat(np.arange(len(texts)), np.diff(word_at))
    follows = np.zeros(len(codes), bool)
    follows[1:] = codes[1:] == codes[:-1]
    word_of_line = np.concatenate([[0], np.cumsum(size)])
    repeats = count(follows, word_of_line[:-1], word_of_line[1:])
    chars = count(solid)
    letters = np.maximum(count(LETTERS[data]), 1)
    mean = chars / np.maximum(size, 1)
    end = np.zeros(len(data) + 1, np.int64)
    end[1:] = np.maximum.accumulate(np.where(solid, np.arange(1, len(data) + 1), 0))
    final = np.append(data, 0)[np.maximum(end[stop] - 1, 0)]
    traits = np.stack([np.ones(len(start)), letters / np.maximum(chars, 1), count(DIGITS[data]) / np.maximum(chars, 1),
                       count(byte_class(SYMBOLS)[data]) / np.maximum(size, 1), count(data == ord("!")) / np.maximum(size, 1),
                       count(MARKUP[data]) / np.maximum(size, 1), count(CAPITALS[data]) / letters,
                       repeats / np.maximum(size, 1), again, size <= 2, size <= 7, ENDS[final], mean > 15, mean < 3], 1)
    number = np.arange(len(start)) - np.searchsorted(owner, owner)

    n = max(0, len(codes) - 2)
    keys = mix(codes[:n].astype(np.uint64) * ODD[0] + codes[1:n + 1].astype(np.uint64) * ODD[1]
               + codes[2:n + 2].astype(np.uint64) * ODD[2] + text_of_word[:n].astype(np.uint64) * ODD[3])
    keys = np.where(text_of_word[:n] == text_of_word[2:n + 2], keys, mix(np.arange(n, dtype=np.uint64)))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    twice = (times > 1)[which] & (text_of_word[:n] == text_of_word[2:n + 2])
    covered = np.zeros(len(codes), bool)
    for i in range(3):
        covered[i:n + i] |= twice
    counts = {"n_words": np.diff(word_at), "word_chars": count(solid & (data & 0xC0 != 0x80), text_at[:-1], text_at[1:]),
              "n_symbols": count(byte_class(SYMBOLS)[data], text_at[:-1], text_at[1:]),
              "n_dup_lines": np.bincount(owner[again], minlength=len(texts)),
              "n_repeat_words": count(covered, word_at[:-1], word_at[1:])}
    return Lines(owner[full], number[full], size[full], np.minimum(traits[full], 1).astype(np.float32)), counts


@dataclass
class LineModel:
    """Marks are 0 for content and 1 for boilerplate. ``weights`` score the second
    against the first for each trait, ``steps`` score pairs of neighbours."""
    weights: np.ndarray
    steps: np.ndarray

    def marks(self, traits: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """The best marks of all lines; those with equal ``sequence`` follow each other."""
        scores = np.zeros((len(traits), 2))
        scores[:, 1] = traits @ self.weights
        came = np.zeros((len(traits), 2), np.int8)
        columns = list(_columns(sequence))
        for before, now in zip(columns, columns[1:]):
            options = scores[before[:len(now)], :, None] + self.steps
            came[now] = options.argmax(1)
            scores[now] += options.max(1)
        best = np.zeros(len(traits), np.int8)
        ends = np.append(sequence[1:] != sequence[:-1], True)[:len(traits)]
        best[ends] = scores[ends].argmax(1)
        for before, now in zip(columns[-2::-1], columns[:0:-1]):
            best[before[:len(now)]] = came[now, best[now]]
        return best


def _columns(sequence: np.ndarray):
    """Indexes of the first lines of all sequences, then of the second ones, and so on.
    Longer sequences come first, so each array goes on with the first ones of the last."""
    starts = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1])[:len(sequence)])
    sizes = np.diff(np.append(starts, len(sequence)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    for step, count in enumerate(alive):
        yield starts[:count] + step


def gradients(model: LineModel, traits: np.ndarray, sequence: np.ndarray, marks: np.ndarray):
    """Log-likelihood of the marks, and its gradients by the forward-backward algorithm."""
    columns = list(_columns(sequence))
    own = np.zeros((len(traits), 2))
    own[:, 1] = traits @ model.weights
    ahead, back = own.copy(), np.zeros_like(own)
    for before, now in zip(columns, columns[1:]):
        paths = ahead[before[:len(now)], :, None] + model.steps
        ahead[now] += np.logaddexp(paths[:, 0], paths[:, 1])
    for before, now in zip(columns[-2::-1], columns[:0:-1]):
        paths = model.steps + (own[now] + back[now])[:, None]
        back[before[:len(now)]] = np.logaddexp(paths[:, :, 0], paths[:, :, 1])
    total = np.logaddexp(*(ahead + back).T)
    share = np.exp(ahead[:, 1] + back[:, 1] - total)
    inner = np.flatnonzero(sequence[1:] == sequence[:-1])
    pairs = np.exp(ahead[inner, :, None] + model.steps + (own[inner + 1] + back[inner + 1])[:, None] - total[inner, None, None])
    seen = np.bincount(marks[inner] * 2 + marks[inner + 1], minlength=4).reshape(2, 2)
    likelihood = (own[np.arange(len(marks)), marks].sum() + (seen * model.steps).sum()
                  - total[np.append(sequence[1:] != sequence[:-1], True)].sum())
    return likelihood, traits.T @ (marks - share), seen - pairs.sum(0)


def train(traits: np.ndarray, sequence: np.ndarray, doubtful: np.ndarray, turns: int = 2, steps: int = 120,
          rate: float = 0.3, decay: float = 1e-3) -> LineModel:
    """Fit to the lines of good texts, all content, and of ``doubtful`` ones.

    Lines of doubtful texts start as boilerplate. After each turn but the last, those
    that the model takes for content are content in the next one.
    """
    model = LineModel(np.zeros(traits.shape[1]), np.zeros((2, 2)))
    marks = doubtful.astype(np.int64)
    for turn in range(turns):
        past = [np.full(x.shape, 1e-8) for x in (model.weights, model.steps)]
        for step in range(steps):
            _, *slopes = gradients(model, traits, sequence, marks)
            for x, slope, seen in zip((model.weights, model.steps), slopes, past):
                slope = slope / len(marks) - decay * x
                seen += slope**2
                x += rate * slope / np.sqrt(seen)
        if turn < turns - 1:
            marks = marks & model.marks(traits, sequence)
    return model


def fit_line_labels(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id",
                    text_column: str = "text", sample: int = 2000) -> LineModel | None:
    """A model learned from at most ``sample`` labelled documents, chosen by a hash of the
    id, and at most twice as many stretches of 64 lines; None without labels 0 and 1."""
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).orderBy(
        F.xxhash64("id"), "label").limit(sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def stretches(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                lines, _ = read_lines(batch["text"].slice(start, stop - start))
                cuts = np.flatnonzero(np.append(True, (lines.text[1:] != lines.text[:-1]) | (
                    lines.number[1:] // WINDOW != lines.number[:-1] // WINDOW))[:len(lines.text)])
                ends = np.append(cuts[1:], len(lines.text))[:len(cuts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].take(pa.array(start + lines.text[cuts])),
                     pa.array([lines.traits[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())], ["label", "traits"])

    found = texts.select("text", "label").mapInArrow(stretches, "label int, traits binary").orderBy(
        F.xxhash64("traits"), "label").limit(2 * sample).toArrow()
    if len(set(found["label"].to_pylist())) < 2:
        return None
    traits = [np.frombuffer(x, np.float32).reshape(-1, len(TRAITS)) for x in found["traits"].to_pylist()]
    sequence = np.repeat(np.arange(len(traits)), [len(x) for x in traits])
    return train(np.concatenate(traits).astype(np.float64), sequence, (found["label"].to_numpy() == 0)[sequence])


def label_lines(docs: DataFrame, model: LineModel | None, text_column: str = "text") -> DataFrame:
    """Add the counts that COUNTS names, ``boilerplate`` (the numbers of lines marked so,
    from 0) and ``content_share`` (the share of words in other lines), replacing columns
    of those names.

    A text without words has a share of 0. Without a model every line is content.
    """
    docs = docs.drop(*COUNTS, "boilerplate", "content_share")

    def label(batches):
        for batch in batches:
            for start, stop in slices(batch[text_column]):
                part = batch.slice(start, stop - start)
                lines, counts = read_lines(part[text_column])
                marks = (model.marks(lines.traits, lines.text) if model else np.zeros(len(lines.text))).astype(bool)
                kept = np.bincount(lines.text[~marks], lines.words[~marks], len(part))
                ends = np.concatenate([[0], np.cumsum(np.bincount(lines.text[marks], minlength=len(part)))])
                for name in COUNTS:
                    part = part.append_column(name, pa.array(counts[name], pa.int64()))
                part = part.append_column("boilerplate", pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(lines.number[marks], pa.int64())))
                yield part.append_column("content_share", pa.array(kept / np.maximum(counts["n_words"], 1), pa.float64()))

    return docs.mapInArrow(label, T.StructType([
        *docs.schema, *[T.StructField(name, T.LongType()) for name in COUNTS],
        T.StructField("boilerplate", T.ArrayType(T.LongType())), T.StructField("content_share", T.DoubleType())]))


def apply_rules(labelled: DataFrame, least_words: int = 50, most_repeated: int = 50, least_content: float = 0.5) -> DataFrame:
    """Add ``base_failed`` (too few words, or more than ``most_repeated`` percent of them
    in repeated three-word windows) and ``kept`` to texts with labelled lines."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return labelled.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= least_content))


def run_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the counts and consist mostly of content lines."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = fit_line_labels(docs, read_table(spark, tables, "labels"), "quality")
    return apply_rules(label_lines(docs, model)).select("doc_id", *COUNTS, "base_failed", "kept", "content_share")
