"""Documents scored by cross-entropy difference.

Two n-gram models over bytes, alike in order, smoothing and vocabulary, are counted
on texts of a target domain and on the whole corpus. A document's score is how much
less the target model loses per byte than the background model: the higher, the
more it reads like the target.

The models are never held in one place. Documents are cut into blocks, and each
block meets the losses of just those n-grams that occur in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.staging import stage
from tidewater.llm.words import LOWER, slices, text_bytes
from tidewater.sources.tables import read_table

ORDER = 4
START = "\n" * (ORDER - 1)
PRIOR = 2.0
BLOCK_BYTES = 8 << 20


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` bytes (A-Z lower-cased) as a number, and the runs of each text."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    count = max(0, len(data) - ORDER + 1)
    key = np.zeros(count, np.uint32)
    for i in range(ORDER):
        key = (key << np.uint32(8)) | data[i:count + i]
    first = np.minimum(at[:-1], count)
    return key, first, np.clip(at[1:] - ORDER + 1, first, None)


def inner_grams(texts: pa.Array) -> pa.Array:
    """The n-grams of all texts, without those that reach from one text into the next."""
    key, first, last = grams(texts)
    inside = np.zeros(len(key) + 1, np.int8)
    np.add.at(inside, first, 1)
    np.add.at(inside, last, -1)
    return pa.array(key[np.cumsum(inside[:-1]) > 0])


def count_grams(texts: DataFrame, column: str) -> DataFrame:
    """``(gram, n)`` over all texts, one row per n-gram and task."""

    def count(batches):
        held: list[pa.StructArray] = []

        def merged():
            table = pa.concat_arrays(held)
            table = pa.table({"gram": table.field(0), "n": table.field(1)}).group_by("gram").aggregate([("n", "sum")])
            return table.rename_columns(["gram", "n"])

        for batch in batches:
            for start, stop in slices(batch["text"]):
                held.append(pc.value_counts(inner_grams(batch["text"].slice(start, stop - start))))
            if len(held) > 16:
                table = merged()
                held[:] = [pa.StructArray.from_arrays([c.combine_chunks() for c in table.columns], ["values", "counts"])]
        if held:
            yield from merged().cast(pa.schema([("gram", pa.int64()), ("n", pa.int64())])).to_batches()

    rows = texts.where(F.length(column) > 0).select(F.concat(F.lit(START), F.col(column)).alias("text"))
    return rows.mapInArrow(count, "gram long, n long")


def in_blocks(texts: DataFrame) -> DataFrame:
    """``texts`` with a ``block`` number shared by about ``BLOCK_BYTES`` of text."""

    def number(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in slices(batch["text"], BLOCK_BYTES):
                yield batch.slice(start, stop - start).append_column("block", pa.array(np.full(stop - start, block)))
                block += 1

    return stage(texts.mapInArrow(number, T.StructType([*texts.schema, T.StructField("block", T.LongType())])), "text-blocks")


def count_block_grams(blocks: DataFrame) -> DataFrame:
    """``(block, gram, n)``; a block that is read in parts has a row for each part."""

    def count(batches):
        for batch in batches:
            block = batch["block"].to_numpy()
            ends = [*np.flatnonzero(np.diff(block)) + 1, len(block)] if len(block) else []
            for start, stop in zip([0, *ends], ends):
                found = pc.value_counts(inner_grams(batch["text"].slice(start, stop - start)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), block[start])), found.field(0).cast(pa.int64()), found.field(1)],
                    ["block", "gram", "n"])

    return stage(blocks.select("block", "text").mapInArrow(count, "block long, gram long, n long"), "block-grams")


def gram_losses(target: DataFrame, background: DataFrame) -> DataFrame:
    """``(gram, target_loss, background_loss)`` for every n-gram of either side.

    Each order is smoothed towards the next lower one with a prior worth ``PRIOR``
    observations; below the first order all bytes are equally likely.
    """
    counts = stage(target.select("gram", F.col("n").alias("t"), F.lit(0).cast("long").alias("b")).union(
        background.select("gram", F.lit(0).cast("long"), "n")).groupBy("gram").agg(F.sum("t").alias("t"), F.sum("b").alias("b")),
        "gram-counts")
    lower = None
    for order in range(1, ORDER + 1):
        level = counts.withColumnRenamed("gram", "key")
        if order < ORDER:
            level = counts.groupBy((F.col("gram") % 256**order).alias("key")).agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
        level = level.withColumn("context", F.shiftright("key", 8))
        around = level.groupBy("context").agg(F.sum("t").alias("all_t"), F.sum("b").alias("all_b"))
        level = level.join(around, "context")
        if lower is None:
            level = level.withColumns({"low_t": F.lit(1 / 256), "low_b": F.lit(1 / 256)})
        else:
            level = level.withColumn("rest", F.col("key") % 256**(order - 1)).join(
                lower.select(F.col("key").alias("rest"), F.col("p_t").alias("low_t"), F.col("p_b").alias("low_b")), "rest")

        def smoothed(side: str) -> Column:
            return (F.col(side) + PRIOR * F.col(f"low_{side}")) / (F.col(f"all_{side}") + PRIOR)

        lower = level.select("key", "t", "b", smoothed("t").alias("p_t"), smoothed("b").alias("p_b"))
    return lower.select(F.col("key").alias("gram"), (-F.log("p_t")).alias("target_loss"),
                        (-F.log("p_b")).alias("background_loss"))


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             target_column: str = "text") -> DataFrame:
    """``(id, n_bytes, target_loss, background_loss, score)`` for every row of ``docs``.

    Losses are means per byte in nats, and ``score`` is background minus target. A
    NULL or empty text has no bytes, NULL losses and score 0. Other columns are ignored.

    Counts cover all texts, and every n-gram is scored with its own losses. A frequent
    n-gram is looked up once per block, not once per document.
    """
    filled = F.when(F.length(text_column) > 0, F.concat(F.lit(START), F.col(text_column))).otherwise("")
    blocks = in_blocks(docs.select(F.col(id_column).alias("id"), filled.alias("text")))
    counted = count_block_grams(blocks)
    losses = gram_losses(count_grams(target, target_column), counted.select("gram", "n"))
    known = counted.select("block", "gram").join(losses, "gram")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        table = np.stack([known["target_loss"].to_numpy(), known["background_loss"].to_numpy()], 1)
        own, parts = known["gram"].combine_chunks().cast(pa.uint32()), []
        for batch in texts.combine_chunks().to_batches():
            for start, stop in slices(batch["text"]):
                key, first, last = grams(batch["text"].slice(start, stop - start))
                running = np.zeros((len(key) + 1, 2))
                if len(key):
                    at = pc.index_in(pa.array(key), own).fill_null(0).to_numpy()
                    np.cumsum(table[at], 0, out=running[1:])
                n = last - first
                total = (running[last] - running[first]) / np.maximum(n, 1)[:, None]
                none = n == 0
                parts.append(pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, stop - start), pa.array(n, pa.int64()), pa.array(total[:, 0], mask=none),
                     pa.array(total[:, 1], mask=none), pa.array(total[:, 1] - total[:, 0])],
                    ["id", "n_bytes", "target_loss", "background_loss", "score"]))
        return pa.Table.from_batches(parts)

    kind = docs.schema[id_column].dataType.simpleString()
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"id {kind}, n_bytes long, target_loss double, background_loss double, score double"
    ).withColumnRenamed("id", id_column)


def run_lm_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document reads like the texts of conversations."""
    return cross_entropy_difference(read_table(spark, tables, "documents"), read_table(spark, tables, "conversations"))
