"""A trie of conversations that share their first turns, built by peeling turns off.

The longest conversations come first. At each depth those that end there join the
nodes left over from one turn deeper; equal prefixes merge into one node, which then
loses its last turn and moves up. Sizes of subtrees grow on the way, so every node
is finished the moment it is found. Copies merge before they move, so that a prefix
shared by very many conversations is one row by the time it reaches the next depth.

Last turns that no other conversation shares have nothing to merge with; they are
peeled off in one go. So there is one round for each depth that conversations share,
however long a single one of them may be.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.session import new_scratch_dir
from tidewater.sources.tables import read_table

BLOCK = 1 << 16
TURNS = "array<struct<turn binary, bytes long>>"


def digested_turns(rows: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as a digest of role and
    text and the text's size in bytes, so that texts need not travel.

    Turns without a position come first; equal positions are ordered by role and the
    text's first 32 characters, then by digest. A NULL role or text is empty, and rows
    without a conversation are left out.
    """
    said, body = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    turn = F.struct(F.col(order).alias("at"), said.alias("role"), F.substring(body, 1, 32).alias("start"),
                    F.unhex(F.md5(F.concat_ws(":", F.length(said), said, body))).alias("turn"),
                    F.octet_length(body).cast("long").alias("bytes"))
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["turn"].alias("turn"), t["bytes"].alias("bytes"))).alias("turns"))


def _prefixes(batches):
    """A digest of every prefix of every conversation, from the empty one on."""
    for batch in batches:
        out = []
        for turns in batch["turns"].to_pylist():
            running = hashlib.blake2b(digest_size=16)
            path = [running.digest()]
            for turn in turns:
                running.update(turn["turn"])
                path.append(running.digest())
            out.append(path)
        sizes = [[0, *(t["bytes"] for t in turns)] for turns in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(out, pa.list_(pa.binary())),
                                          pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "path", "sizes"])


def _digest_ends(batches):
    """One row per group of copies, whose ids arrive in order and in blocks."""
    now, running = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now and row["path"][-1] == now["path"][-1]:
                running.update(b"," + row["ids"].encode())
                now["n_convs"] += row["n_convs"]
                continue
            if now:
                done.append(now | {"ends_sha256": running.hexdigest()})
            now, running = row, hashlib.sha256(row["ids"].encode())
        yield _ended(done)
    yield _ended([now | {"ends_sha256": running.hexdigest()}] if now else [])


def _ended(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("path", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("conv_id", pa.int64()),
        ("n_convs", pa.int64()), ("ends_sha256", pa.string())]))


def copies(conversations: DataFrame) -> DataFrame:
    """Equal conversations as one row: their number, smallest id, and SHA-256 of all
    ids in ascending order, joined by commas."""
    paths = conversations.mapInArrow(_prefixes, "conv_id long, path array<binary>, sizes array<long>")
    blocks = paths.groupBy(F.element_at("path", -1).alias("end"), F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    return blocks.repartition("end").sortWithinPartitions("end", "block").select(
        "path", "sizes", "conv_id", "n_convs", "ids").mapInArrow(
        _digest_ends, "path array<binary>, sizes array<long>, conv_id long, n_convs long, ends_sha256 string")


SUMS = ("n_children", "n_leaves", "saved_tokens")
NODE = ("node binary, parent binary, depth long, conv_id long, n_convs long, ends_sha256 string, "
        "n_children long, n_leaves long, saved_tokens long")


def _own_turns(batches):
    """The nodes of turns from ``own_from`` on, which belong to one group of copies alone."""
    for batch in batches:
        for row in batch.to_pylist():
            first, last = row["own_from"], len(row["path"]) - 1
            count = last - first + 1
            saved = np.cumsum(row["sizes"][:first - 1:-1])[::-1] * (row["n_convs"] - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["path"][first:], pa.binary()), pa.array(row["path"][first - 1:-1], pa.binary()),
                pa.array(np.arange(first, last + 1)), pa.array(np.full(count, row["conv_id"])),
                pa.array(np.full(count, row["n_convs"])), pa.array([None] * (count - 1) + [row["ends_sha256"]], pa.string()),
                pa.array((np.arange(first, last + 1) < last).astype(np.int64)), pa.array(np.ones(count, np.int64)), pa.array(saved)],
                [field.split()[0] for field in NODE.split(", ")])


def peel_own_turns(ended: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, waiting)``: the nodes that a single group of copies has for itself, and what
    each group brings to the deepest node it shares, by ``depth``."""
    prefixes = ended.select(F.element_at("path", -1).alias("end"), F.posexplode("path").alias("depth", "node"))
    alone = prefixes.groupBy("node").agg(F.count(F.lit(1)).alias("groups"), F.min("end").alias("end"), F.min("depth").alias("depth"))
    own = alone.where("groups = 1 AND depth > 0").groupBy("end").agg(F.min("depth").alias("own_from"))
    groups = stage(ended.join(own, F.element_at("path", -1) == F.col("end"), "left").drop("end"), "peeled-conversations")
    peeled, whole = groups.where("own_from IS NOT NULL"), groups.where("own_from IS NULL")
    last = F.slice("sizes", F.col("own_from") + 1, F.size("sizes"))
    saved = (F.col("n_convs") - 1) * F.aggregate(last, F.lit(0).cast("long"), lambda total, size: total + size)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    columns = ["conv_id", "n_convs"]
    waiting = whole.select((F.size("path") - 1).alias("depth"), "path", "sizes", *columns, "ends_sha256",
                           *[none.alias(c) for c in SUMS]).unionByName(peeled.select(
                               (F.col("own_from") - 1).alias("depth"), F.slice("path", F.lit(1), F.col("own_from")).alias("path"),
                               F.slice("sizes", F.lit(1), F.col("own_from")).alias("sizes"), *columns,
                               F.lit(None).cast("string").alias("ends_sha256"), one.alias("n_children"), one.alias("n_leaves"),
                               saved.alias("saved_tokens")))
    return peeled.mapInArrow(_own_turns, NODE), stage(waiting, "waiting-conversations")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``conversations`` has unique integer ``conv_id`` and ``turns`` as given by
    ``digested_turns``; one without turns ends at the root. A node is named by its depth
    and the smallest ``conv_id`` below it. ``saved_tokens`` is what storing every turn
    once saves in its subtree, in bytes. An empty table has no nodes.
    """
    spark = conversations.sparkSession
    nodes, waiting = peel_own_turns(stage(copies(conversations), "ended-conversations"))
    deepest = waiting.agg(F.max("depth")).first()[0]
    folder, left = new_scratch_dir(spark, "trie-levels"), None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        rows = waiting.where(F.col("depth") == depth).drop("depth")
        if left is not None:
            rows = rows.unionByName(left.select(
                F.slice("path", 1, depth + 1).alias("path"), F.slice("sizes", 1, depth + 1).alias("sizes"), "conv_id",
                "n_convs", F.lit(None).cast("string").alias("ends_sha256"), F.lit(1).cast("long").alias("n_children"),
                "n_leaves", "saved_tokens"))
        level = rows.groupBy(F.element_at("path", -1).alias("node")).agg(
            F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
            F.max("ends_sha256").alias("ends_sha256"), *[F.sum(c).alias(c) for c in ("n_convs", *SUMS)])
        level = level.withColumns({
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.element_at("sizes", -1)})
        level.write.parquet(f"{folder}/depth={depth}")
        left = spark.read.schema(level.schema).parquet(f"{folder}/depth={depth}")
    if left is not None:
        shared = spark.read.schema(left.schema.add("depth", "long")).parquet(folder)
        nodes = nodes.unionByName(shared.withColumn("parent", F.get("path", F.size("path") - 2)).drop("path", "sizes"))
    nodes = stage(nodes, "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def share_openings(conversations: DataFrame, among: int = 5, longest: int = 9) -> DataFrame:
    """Give conversations the opening turns of another one, as if they had forked.

    Each conversation takes its first turns, fewer than ``longest`` and drawn by a hash of
    its id, from the one whose id is the next lower multiple of ``among``.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % longest).cast("int")
    first = conversations.select(F.col("conv_id").alias("base"), F.col("turns").alias("opening"))
    own = conversations.withColumns({"taken": taken, "base": F.col("conv_id") - F.col("conv_id") % among})
    opening = F.coalesce(F.slice("opening", F.lit(1), F.col("taken")), F.array().cast(TURNS))
    rest = F.slice("turns", F.col("taken") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return own.join(first, "base", "left").select("conv_id", F.concat(opening, rest).alias("turns"))


def run_prefix_trie(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all conversations after some have taken over others' openings."""
    turns = stage(digested_turns(read_table(spark, tables, "conversations")), "digested-turns")
    return prefix_trie(share_openings(turns))
