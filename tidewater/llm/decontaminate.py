"""Training documents that contain test items, exactly or edited.

An item's word pairs that are rarest in the corpus are the seeds that bring a passage
and the item together; a Smith-Waterman alignment of their words then measures how
much of the item the passage holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.words import shingle_hashes, slices, word_hashes
from tidewater.sources.tables import read_table

SEED_WORDS = 2
FILTER_BITS = 24
STEP = 64


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each passage row with its item row.

    A matching word counts 1, a replaced, missing or added one -1. Rows are padded
    with 0 in passages and 1 in items, which match nothing.
    """
    across = np.arange(passages.shape[1] + 1, dtype=np.int32)
    row, best = np.zeros((len(passages), len(across)), np.int32), np.zeros(len(passages), np.int32)
    for word in items.T:
        new = np.maximum(row - 1, 0)
        np.maximum(new[:, 1:], row[:, :-1] + np.where(passages == word[:, None], 1, -1), out=new[:, 1:])
        row = np.maximum.accumulate(new + across, 1) - across
        np.maximum(best, row.max(1), out=best)
    return best


def _rows(arrays: list[np.ndarray], filler: int) -> np.ndarray:
    out = np.full((len(arrays), max(map(len, arrays))), filler, np.uint64)
    for row, values in zip(out, arrays):
        row[:len(values)] = values
    return out


def _filter(seeds: DataFrame) -> Broadcast:
    """A bit for every value that the first ``FILTER_BITS`` bits of a seed can have, set if a seed has it."""
    marks = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("mark")).distinct().toArrow()["mark"]
    known = np.zeros(1 << FILTER_BITS, bool)
    known[marks.to_numpy()] = True
    return seeds.sparkSession.sparkContext.broadcast(np.packbits(known))


def _met(batches: Iterator[pa.RecordBatch], packed: np.ndarray, widths: list[int]) -> Iterator[tuple]:
    """``(ids, seeds, owners, spots)`` per slice of texts: the runs of words that pass the filter,
    the row of ``ids`` whose text holds each, and its place there."""
    known = np.unpackbits(packed).view(bool)
    for batch in batches:
        for start, stop in slices(batch["text"]):
            hashes, at = word_hashes(batch["text"].slice(start, stop - start))
            for width in widths:
                if len(hashes) < width:
                    continue
                seeds = shingle_hashes(hashes, width)
                met = np.flatnonzero(known[seeds >> np.uint64(64 - FILTER_BITS)])
                owner = np.searchsorted(at, met, side="right") - 1
                inside = met + width <= at[owner + 1]
                met, owner = met[inside], owner[inside]
                yield batch["id"].slice(start, stop - start), seeds[met], owner, met - at[owner]


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_id: str = "item_id", item_text: str = "text", least: float = 0.6) -> DataFrame:
    """``(id, item, score)`` for documents that hold a test item.

    ``score`` is the alignment score divided by the words of the item: 1 for an exact
    copy, ``least`` when a fifth of the words are replaced. Edits break at most as many of
    an item's word pairs as they cost points, so a match lacks a share of ``1 - least`` of
    them at most. Taking that many of the rarest pairs and one more as seeds therefore
    leaves common pairs out without losing a match. An item of one word is its own seed.
    ``least`` must be over a half.

    Items without words, NULL texts and NULL item ids take no part; rows that repeat an
    id are aligned one by one and report their best score. Other columns are ignored.
    """
    if not 0.5 < least <= 1:
        raise ValueError("least must be over 0.5 and at most 1")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("item IS NOT NULL").distinct()
    item_kind, kind = (x.dataType.simpleString() for x in (items.schema["item"], docs.schema["id"]))

    def cut(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                hashes, at = word_hashes(batch["text"].slice(start, stop - start))
                for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                    if b > a:
                        seeds = shingle_hashes(hashes[a:b], SEED_WORDS).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [batch["item"].slice(start + i, 1), pa.array([hashes[a:b].tobytes()]), pa.array([b - a], pa.int32()),
                             pa.array([seeds], pa.list_(pa.int64()))], ["item", "words", "size", "seeds"])

    items = stage(items.mapInArrow(cut, f"item {item_kind}, words binary, size int, seeds array<long>"), "items")
    seeds = items.select("item", "words", "size", F.posexplode("seeds").alias("place", "seed"))
    widths = [r[0] for r in items.select(F.least("size", F.lit(SEED_WORDS))).distinct().collect()]
    every = _filter(seeds)

    def count(batches):
        for _, found, _, _ in _met(batches, every.value, widths):
            seed, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(n)], ["seed", "n"])

    common = docs.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("item", "words").orderBy(F.coalesce("n", F.lit(0)), "seed", "place"))
    rare = seeds.join(common, "seed", "left").withColumn("rank", rank).where(
        F.col("rank") <= F.floor(F.col("size") * (1 - least) + 1e-9) + 1)
    rare = stage(rare.select("seed", "item", "place"), "rare-seeds")
    chosen = _filter(rare)

    def find(batches):
        for ids, found, owner, spot in _met(batches, chosen.value, widths):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(found.view(np.int64)),
                                              pa.array(spot.astype(np.int32))], ["id", "seed", "spot"])

    hits = docs.mapInArrow(find, f"id {kind}, seed long, spot int")
    spots = hits.join(rare, "seed").select(
        "id", "item", F.floor((F.col("spot") - F.col("place")) / STEP).cast("int").alias("at")).distinct()
    spots = spots.join(items.select("item", "words"), "item").groupBy("id").agg(
        F.collect_list(F.struct("item", "at", "words")).alias("spots"))
    spots = spots.hint("merge")  # grows with the corpus, like the texts
    both = docs.join(spots, docs["id"].eqNullSafe(spots["id"])).drop(spots["id"])

    def measure(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                hashes, at = word_hashes(part["text"])
                owner, item, passage, test = [], [], [], []
                for i, spots in enumerate(part["spots"].to_pylist()):
                    own = hashes[at[i]:at[i + 1]]
                    for spot in spots:
                        words = np.frombuffer(spot["words"], np.uint64)
                        slack = int(len(words) * (1 - least)) + 1
                        begin = spot["at"] * STEP
                        owner.append(i)
                        item.append(spot["item"])
                        test.append(words)
                        passage.append(own[max(0, begin - slack):max(0, begin + STEP + len(words) + slack)])
                order = sorted(range(len(test)), key=lambda j: len(test[j]))
                for a in range(0, len(order), 256):
                    chosen = order[a:a + 256]
                    score = align(_rows([passage[j] for j in chosen], 0), _rows([test[j] for j in chosen], 1))
                    score = score / np.array([len(test[j]) for j in chosen])
                    good = np.flatnonzero(score >= least)
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].take(pa.array([owner[chosen[g]] for g in good], pa.int64())),
                         pa.array([item[chosen[g]] for g in good], part["spots"].type.value_type.field("item").type), pa.array(score[good])],
                        ["id", "item", "score"])

    found = both.select("id", "text", "spots").mapInArrow(measure, f"id {kind}, item {item_kind}, score double")
    return found.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_id)).agg(F.max("score").alias("score"))


def run_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
