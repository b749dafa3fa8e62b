"""Lines repeated across documents, removed with levelled sorted runs of hashes.

A run is a table of line hashes sorted by hash. Every new batch is joined against
the runs to find the lines not seen before, and adds its own hashes as a new run;
when a level holds ``FANOUT`` runs they are merged into one run of the next level,
so a batch meets few runs and every hash is rewritten a logarithmic number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.sources.tables import read_table

FANOUT = 2
SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SeenLines:
    """Hashes of all lines seen so far, in levelled sorted runs."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Rows of ``batch(hash, ...)`` whose hash is in no run."""
        for runs in self.levels:
            for run in runs:
                batch = batch.join(run, "hash", "left_anti")
        return batch

    def add(self, hashes: DataFrame) -> None:
        """Add a batch's own distinct hashes, then compact full levels."""
        self.levels[0].append(self._run(hashes))
        for level, runs in enumerate(self.levels):
            if len(runs) == FANOUT:
                merged = runs[0]
                for run in runs[1:]:
                    merged = merged.union(run)
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._run(merged))

    @staticmethod
    def _run(hashes: DataFrame) -> DataFrame:
        return stage(hashes.repartition("hash").sortWithinPartitions("hash"), "line-run")


def line_key(line: Column) -> Column:
    """The line without surrounding ASCII white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def key_hashes(text: Column, min_chars: int) -> Column:
    """A hash per line of the text; 0 for lines too short to be compared."""

    def hashed(line: Column) -> Column:
        return F.when(F.length(line) < min_chars, F.lit(0).cast("long")).otherwise(
            F.when(F.length(F.btrim(line, F.lit(SPACE))) < min_chars, F.lit(0).cast("long"))
            .otherwise(F.xxhash64(line_key(line))))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), hashed)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40,
                        min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``(id, kept, n_lines, n_dropped)`` for every row of ``docs``.

    Lines whose key has ``min_chars`` characters and occurs in ``min_docs``
    documents stay only in the document with the largest id. A NULL or empty text
    is one empty line; a text that loses all lines is empty. Rows with the same id
    are one document; rows without an id are one document with the smallest id.

    Frequent lines pass through the runs in batches from the largest id down, so a
    line not seen before is in the document that keeps it. Keys are compared by
    64-bit hashes.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    order = F.struct(F.col("id").isNotNull().alias("known"), "id")
    lines = docs.select(order.alias("doc"), F.explode(F.array_distinct(key_hashes(F.col("text"), min_chars))).alias("hash"))
    lines = stage(lines.where("hash <> 0"), "lines")
    frequent = lines.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("hash")
    found = stage(lines.join(frequent, "hash").distinct(), "frequent-lines")
    held = found.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") < min_docs).select("hash")
    found = found.join(held, "hash", "left_anti")

    cuts = found.where("doc.known").select(F.percentile_approx("doc.id", [i / batches for i in range(1, batches)])
                                           ).first()[0] or []
    bounds = [None, *sorted(set(cuts), reverse=True), None]
    seen, keepers = SeenLines(), None
    for upper, lower in zip(bounds[:-1], bounds[1:]):
        batch = found
        if upper is not None:
            batch = batch.where(~F.col("doc.known") | (F.col("doc.id") <= upper))
        if lower is not None:
            batch = batch.where(F.col("doc.known") & (F.col("doc.id") > lower))
        fresh = stage(seen.unseen(batch).groupBy("hash").agg(F.max("doc").alias("doc")), "fresh-lines")
        keepers = fresh if keepers is None else keepers.union(fresh)
        if lower is not None:
            seen.add(fresh.select("hash"))

    drops = found.join(keepers, ["hash", "doc"], "left_anti").groupBy("doc").agg(F.collect_list("hash").alias("drops"))
    # Both sides grow with the corpus, so the plan is the same at every size.
    rows = docs.withColumn("doc", order).join(drops.hint("merge"), "doc", "left")
    texts = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    gone = F.transform(key_hashes(F.col("text"), min_chars), lambda h: F.array_contains("drops", h))
    kept = F.when(F.col("drops").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.filter(texts, lambda _, i: ~F.get("gone", i)), "\n"))
    rows = rows.withColumn("gone", F.when(F.col("drops").isNotNull(), gone))
    return rows.select(F.col("id").alias(id_column), kept.alias("kept"), F.size(texts).cast("long").alias("n_lines"),
                       F.coalesce(F.size(F.filter("gone", lambda g: g)), F.lit(0)).cast("long").alias("n_dropped"))


def run_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of every document without repeated lines."""
    found = drop_repeated_lines(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
