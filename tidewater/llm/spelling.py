"""Spelling variants of a vocabulary, found through a reduced alphabet.

Letters are mapped to a few symbols. Two words one edit apart have reduced forms
that are equal or one edit apart, so the words around each reduced form are generated
and joined with the reduced vocabulary; only words that meet there are compared
letter by letter. Fewer symbols mean fewer generated forms and more comparisons.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.words import LOWER, mix, slices, text_bytes
from tidewater.sources.tables import read_table

SYMBOLS = 8
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
ACCENTED = 0xC3
"""First byte of the letters from U+00C0 to U+00FF, which take two bytes."""


def letter_runs(texts: pa.Array, least: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Maximal runs of at least ``least`` letters, A-Z lower-cased, as a binary
    array, with the text and the number of letters of each."""
    data, text_at = text_bytes(texts)
    ascii_only = data | 0x20
    letter = (ascii_only >= 97) & (ascii_only <= 122) & (data < 128) | (data == ACCENTED)
    letter[1:] |= data[:-1] == ACCENTED
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    inner = text_at[:-1][text_at[:-1] < len(data)]
    first[inner] = letter[inner]
    at = np.flatnonzero(first)
    packed = LOWER[data[letter]]
    starts = np.append(np.cumsum(letter, dtype=np.int64)[at] - 1, len(packed))
    letters = np.diff(np.concatenate([[0], np.cumsum(packed & 0xC0 != 0x80)])[starts])
    runs = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(starts), pa.py_buffer(packed)])
    long = letters >= least
    return runs.filter(pa.array(long)), (np.searchsorted(text_at, at, "right") - 1)[long], letters[long]


def _slips(least: int, every: int):
    """Count words per slice of texts. Of the runs whose keyed hash ``every``
    divides, one letter is left out."""

    def count(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                runs, texts, letters = letter_runs(part["text"], least)
                coded = runs.dictionary_encode()
                codes, distinct = coded.indices.to_numpy(), np.array(coded.dictionary.to_pylist() + [b""], object)
                kept = np.ones(len(codes), bool)
                found = Counter()
                if every:
                    seeds = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in part["id"].to_pylist()])
                    hashes = np.fromiter(map(zlib.crc32, distinct[codes], seeds[texts].tolist()), np.int64, len(codes))
                    kept = hashes % every != 0
                    for code, size, h in zip(codes[~kept], letters[~kept], hashes[~kept]):
                        if size > least:
                            word = distinct[code].decode()
                            found[word[:h % size] + word[h % size + 1:]] += 1
                counts = np.bincount(codes[kept], minlength=len(distinct))
                own = np.flatnonzero(counts)
                words = pa.array(distinct[own], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([words, pa.array(list(found), pa.string())]), pa.array(
                    np.concatenate([counts[own], np.fromiter(found.values(), np.int64, len(found))]))], ["word", "n"])

    return count


def vocabulary(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_letters: int = 7,
               least_count: int = 2, slip_every: int | None = None) -> DataFrame:
    """``(word, n)``: runs of letters (A-Z and U+00C0 to U+00FF, with A-Z lower-cased)
    of all texts that have enough letters and occurrences.

    ``slip_every`` plants typing slips to measure the grouping with: a run loses the
    letter at ``h % length`` if ``slip_every`` divides h, the CRC-32 of ``<id>:<run>``.
    A NULL text has no words; a NULL id counts as empty text.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = texts.mapInArrow(_slips(least_letters, slip_every), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _reduced(words: pa.Array):
    """Sums over the letters of all words, from which the hash of any reduced word
    and of its edited forms follows: the hash is the sum of symbol times BASE**place."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy()
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    symbols = (points % SYMBOLS + 1).astype(np.uint64)
    powers = np.full(int(sizes.max(initial=0)) + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(points)) - starts[owner]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers[place], dtype=np.uint64)])
    return symbols, powers[place], sums, starts, starts + sizes, owner


def _keys(batches):
    for batch in batches:
        for start, stop in slices(batch["word"], 1 << 20):
            part = batch.slice(start, stop - start)
            _, _, sums, first, last, _ = _reduced(part["word"])
            yield part.append_column("key", pa.array(mix(sums[last] - sums[first]).view(np.int64)))


def _neighbours(batches):
    """For each word, the keys of its reduced form after one deletion or after one
    replacement by a higher symbol. Insertions and other replacements are the same
    edits seen from the other word."""
    for batch in batches:
        for start, stop in slices(batch["word"], 1 << 20):
            symbols, power, sums, first, last, owner = _reduced(batch["word"].slice(start, stop - start))
            keys = batch["key"].slice(start, stop - start).to_numpy()
            whole = (sums[last] - sums[first])[owner]
            at = np.arange(len(symbols))
            fresh = np.ones(len(symbols), bool)  # deleting the second of two equal symbols gives the same word
            fresh[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
            shorter = sums[at] - sums[first[owner]] + (sums[last[owner]] - sums[at + 1]) * np.uint64(UNBASE)
            yield _links(shorter[fresh], keys[owner[fresh]])
            for symbol in range(2, SYMBOLS + 1):
                lower = symbols < symbol
                yield _links(whole[lower] + (np.uint64(symbol) - symbols[lower]) * power[lower], keys[owner[lower]])


def _links(near: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(mix(near).view(np.int64)), pa.array(keys)], ["near", "key"])


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    same, most = 0, min(len(a), len(b))
    while same < most:  # halve the range in which the first difference lies
        middle = (same + most + 1) // 2
        same, most = (middle, most) if a[:middle] == b[:middle] else (same, middle - 1)
    return a != b and a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _verified(batches):
    for batch in batches:
        yield batch.filter(pa.array(map(one_edit, batch["word"].to_pylist(), batch["near"].to_pylist()), pa.bool_()))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all ordered pairs of words in ``(word, n)`` that differ
    by exactly one inserted, deleted or replaced letter."""
    keyed = stage(words.mapInArrow(_keys, "word string, n long, key long"), "reduced-words")
    reduced = keyed.groupBy("key").agg(F.min("word").alias("word"))
    links = reduced.mapInArrow(_neighbours, "near long, key long").join(
        reduced.select(F.col("key").alias("near")), "near").distinct()
    links = stage(links, "reduced-links")
    both = links.select("key", "near").unionByName(links.select(F.col("near").alias("key"), F.col("key").alias("near")))
    both = both.unionByName(reduced.select("key", F.col("key").alias("near"))).distinct()
    other = keyed.select(F.col("key").alias("near"), F.col("word").alias("other"), F.col("n").alias("near_n"))
    pairs = keyed.join(both, "key").join(other, "near").where(F.abs(F.length("word") - F.length("other")) <= 1)
    return pairs.select("word", F.col("other").alias("near"), "near_n").mapInArrow(
        _verified, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Group words under their most frequent spelling.

    ``words`` holds distinct words and counts, ``(word, n)``. ``form`` is the nearby word
    of largest count, the smallest in code-point order among equals, if it is at least
    ``times`` as frequent; otherwise NULL. ``root`` follows forms from the word to the
    last one, ``n_near`` counts nearby words, and ``form_n`` is the count of the form.
    """
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near"))).alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    found = stage(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")), "word-forms")
    steps = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, times)))):  # counts grow by ``times`` at each step
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("last"))
        steps = stage(steps.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root")), "word-roots")
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of all documents, typing slips included."""
    words = stage(vocabulary(read_table(spark, tables, "documents"), slip_every=31), "vocabulary")
    return spelling_variants(words)
