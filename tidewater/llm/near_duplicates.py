"""Near-duplicate documents by b-bit MinHash.

Each document is its set of word shingles. Minima of seeded hashes, cut into
bands, bring documents together that probably overlap; the low bits of the
minima, packed, estimate the overlap of two documents from a bit count,
corrected for bits that agree by chance; pairs whose estimate is near enough are
confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.staging import stage
from tidewater.llm.words import ODD, mix, shingle_hashes, slices, word_hashes
from tidewater.sources.tables import read_table

BITS = 2
MISSED = 1e-6
BLOCK = 140


def band_rows(similarity: Fraction, bands: int) -> int:
    """The most minima per band at which two documents of this similarity share
    no band with a probability of ``MISSED`` at most."""
    rows = 1
    while (1 - float(similarity) ** (rows + 1)) ** bands <= MISSED:
        rows += 1
    return rows


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, in ranges of rows."""
    for start, stop in slices(texts):
        hashes, at = word_hashes(texts.slice(start, stop - start))
        yield start, [np.unique(shingle_hashes(hashes[a:b], width)) for a, b in zip(at[:-1], at[1:])]


def signatures(sets: list[np.ndarray], bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the minima, one row per non-empty set."""
    flat = np.concatenate(sets)
    low = (flat >> np.uint64(16)).astype(np.uint32)
    at = np.cumsum([0, *map(len, sets[:-1])])
    rng = np.random.default_rng(29)
    minima = np.empty((bands * rows, len(sets)), np.uint32)
    for row in minima:
        flip, factor = rng.integers(0, 2**32, 2, dtype=np.uint32)
        np.minimum.reduceat((low ^ flip) * (factor | np.uint32(1)), at, out=row)
    grouped = minima.reshape(bands, rows, -1).astype(np.uint64)
    keys = mix((grouped * ODD[:rows, None]).sum(1) + np.arange(bands, dtype=np.uint64)[:, None] * ODD[rows])
    # The multiplier keeps order in the high bits; mixing makes the low bits of two different minima independent.
    kept = mix(minima.astype(np.uint64)) & np.uint64(2**BITS - 1)
    per_word = 64 // BITS
    kept = np.pad(kept, ((0, -len(kept) % per_word), (0, 0)))
    shifts = (np.arange(per_word, dtype=np.uint64) * np.uint64(BITS))[:, None]
    packed = (kept.reshape(-1, per_word, len(sets)) << shifts).sum(1, dtype=np.uint64)
    return keys.T.view(np.int64), np.ascontiguousarray(packed.T)


def estimate(packed: np.ndarray, minima: int) -> np.ndarray:
    """Similarity of all pairs of rows from the bits in which they differ."""
    low = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    differ = np.zeros((len(packed), len(packed)), np.int32)
    for column in packed.T:
        x = column[:, None] ^ column[None, :]
        for shift in range(1, BITS):
            x = x | (x >> np.uint64(shift))
        differ += np.bitwise_count(x & low)
    chance = 0.5**BITS
    return (1 - differ / minima - chance) / (1 - chance)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of all pairs of sets."""
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = found[column] > 1
    number = np.cumsum(found > 1) - 1
    row, column, width = row[shared], number[column[shared]], int((found > 1).sum())
    common = np.zeros((len(sets), len(sets)))
    step = max(1, (8 << 20) // len(sets))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, width, step):
        a, b = np.searchsorted(column, [start, start + step])
        part = np.zeros((len(sets), min(step, width - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common.astype(np.int64)


def block_links(packed: np.ndarray, sets: list[np.ndarray], minima: int, similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect what is connected within a block of documents."""
    margin = 6 * math.sqrt(0.25 / minima)
    near = estimate(packed, minima) >= float(similarity) - margin
    np.fill_diagonal(near, False)
    rows = np.flatnonzero(near.any(1))
    if not len(rows):
        return []
    common = overlaps([sets[i] for i in rows])
    size = np.diag(common)
    linked = common * (similarity.denominator + similarity.numerator) >= similarity.numerator * (size[:, None] + size)
    linked &= near[np.ix_(rows, rows)]
    links, open_ = [], np.ones(len(rows), bool)
    for root in range(len(rows)):
        if open_[root]:
            open_[root] = False
            frontier = np.array([root])
            while len(frontier):
                frontier = np.flatnonzero(linked[frontier].any(0) & open_)
                open_[frontier] = False
                links += [(int(rows[root]), int(rows[i])) for i in frontier]
    return links


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    similarity: Fraction = Fraction(4, 5), bands: int = 40) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``similarity`` or more; ``component_id`` is the smallest
    id reachable over links. A text of fewer words is one shingle; NULL texts and
    texts without words have no shingles and link with nothing. Rows that repeat
    an id are kept as they are; a NULL id is never the smallest unless a component
    has no other. Other columns are ignored.

    Documents with equal sets are one node. Nodes sharing a band form candidate
    groups; groups are compared in pairs of blocks of ``BLOCK`` nodes, so neither
    memory nor a task grows with a group, and only links that span a block leave
    it. A pair at the threshold is missed with probability ``MISSED``.
    """
    rows = band_rows(similarity, bands)
    minima = bands * rows
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            for start, sets in shingle_sets(batch["text"], width):
                full = [i for i, s in enumerate(sets) if len(s)]
                keys, packed = signatures([sets[i] for i in full], bands, rows) if full else ([], [])
                node, band, bits = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                for i, k, p in zip(full, keys, packed):
                    node[i], band[i], bits[i] = xxhash.xxh3_128_digest(sets[i]), k, p.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(node, pa.binary()), pa.array(bits, pa.binary()), pa.array(band, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "node", "bits", "bands"])

    signed = stage(docs.mapInArrow(sign, f"id {id_type}, n_shingles long, node binary, bits binary, bands array<long>"),
                   "signatures")
    nodes = stage(signed.where("node IS NOT NULL").groupBy("node")
                  .agg(F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("bands").alias("bands")), "nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    group = connected_components(banded.join(shared.drop("high"), "band").select(F.col("node").alias("a"),
                                                                                 F.col("low").alias("b")))
    links = _confirmed(docs, nodes.drop("bands"), group, width, minima, similarity)
    component = connected_components(links)
    ids = nodes.select("node", "id").join(component, "node", "left")
    lowest = ids.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("low"))
    ids = stage(ids.join(lowest, "component", "left").select("node", F.coalesce("low", "id").alias("component_id")), "ids")
    found = signed.select("id", "n_shingles", "node").join(ids, "node", "left")
    return found.select(F.col("id").alias(id_column), "n_shingles",
                        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _confirmed(docs: DataFrame, nodes: DataFrame, group: DataFrame, width: int, minima: int,
               similarity: Fraction) -> DataFrame:
    """Links ``(a, b)`` within candidate groups, confirmed on full sets."""
    sizes = group.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = stage(nodes.join(group, "node").join(sizes, "component")
                    .select("node", "id", "bits", "component", "blocks"), "members")

    def measure(batches):
        for batch in batches:
            for start, sets in shingle_sets(batch["text"], width):
                own = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
                out = batch.slice(start, len(sets)).drop_columns(["text"])
                out = out.append_column("sets", pa.array([s.tobytes() for s in sets], pa.binary()))
                yield out.filter(pa.array([a == b for a, b in zip(own, out["node"].to_pylist())], pa.bool_()))

    texts = docs.join(members, docs["id"].eqNullSafe(members["id"])).drop(docs["id"]).select(
        "text", "node", "bits", "component", "blocks")
    full = texts.mapInArrow(measure, "node binary, bits binary, component binary, blocks int, sets binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = full.withColumn("own", own).select(
        "node", "bits", "sets", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "own")
    spread = spread.select("node", "bits", "sets", F.xxhash64("component", F.least("own", "other"),
                                                              F.greatest("own", "other")).alias("block"))

    def compare(batches):
        def links(table):
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(table), -1)
            sets = [np.frombuffer(s, np.uint64) for s in table["sets"].to_pylist()]
            node = table["node"].to_pylist()
            return [(node[a], node[b]) for a, b in block_links(bits, sets, minima, similarity)]

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]).combine_chunks() if waiting is not None else table
            block = table["block"].to_numpy()
            cut = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist()]
            found = [x for a, b in zip(cut[:-1], cut[1:]) if b - a > 1 for x in links(table.slice(a, b - a))]
            waiting = table.slice(cut[-1])
            if found:
                yield pa.RecordBatch.from_pydict({"a": [x[0] for x in found], "b": [x[1] for x in found]},
                                                 pa.schema([("a", pa.binary()), ("b", pa.binary())]))
        if waiting is not None and len(waiting) > 1:
            found = links(waiting)
            yield pa.RecordBatch.from_pydict({"a": [x[0] for x in found], "b": [x[1] for x in found]},
                                             pa.schema([("a", pa.binary()), ("b", pa.binary())]))

    return spread.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a binary, b binary")


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents in groups of near copies: three-word shingles, similarity 0.85."""
    found = near_duplicates(read_table(spark, tables, "documents"), width=3, similarity=Fraction(17, 20))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
