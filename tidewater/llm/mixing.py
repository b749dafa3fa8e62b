"""Sources mixed to target weights by hierarchical token budgets.

Weights are given for the values of each level, from domains down to sources. A
budget is divided by weight at every node; what a child can't supply goes to its
siblings first, and only what a whole branch can't supply to its ancestors' other
branches. Each source then gives the first tokens of its seeded epochs: complete
passes over its documents in random order, and a prefix of the next pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.sources.tables import read_table

BROADCAST_LEAVES = 10_000
SPLIT_BITS = 8
WORDS = r"[^\x20\x09-\x0D]+"


@dataclass
class Leaf:
    path: tuple
    tokens: int
    budget: int = 0


def divide(budget: int, weights: Sequence[float], low: Sequence[int], high: Sequence[int]) -> list[int]:
    """``budget`` in proportion to ``weights``, each part within its bounds. What a
    bound takes or leaves is divided among the others by weight."""
    budget = min(max(budget, sum(low)), sum(high))
    scale = sum(high) + 1.0
    least, most = 0.0, max((scale / w for w in weights if w > 0), default=0.0)
    for _ in range(200):
        middle = (least + most) / 2
        if sum(min(max(middle * w, a), b) for w, a, b in zip(weights, low, high)) < budget:
            least = middle
        else:
            most = middle
    parts = [min(max(int(most * w), a), b) for w, a, b in zip(weights, low, high)]
    for weighted in (True, False):
        while budget != sum(parts):
            change = 1 if budget > sum(parts) else -1
            room = [i for i, p in enumerate(parts) if (p < high[i] if change > 0 else p > low[i])
                    and (weights[i] > 0 or not weighted)]
            if not room:
                break
            each = max(1, abs(budget - sum(parts)) // len(room))
            for i in room[:max(1, abs(budget - sum(parts)))]:
                parts[i] = min(high[i], parts[i] + each) if change > 0 else max(low[i], parts[i] - each)
    return parts


def allot(leaves: list[Leaf], budget: int, weights: Sequence[Mapping[str, float]], least: float, most: float,
          level: int = 0) -> None:
    """Set the budget of all leaves below a node. Values without a weight have 1."""
    if level == len(weights):
        leaves[0].budget = budget
        return
    children = defaultdict(list)
    for leaf in leaves:
        children[leaf.path[level]].append(leaf)
    groups = [children[k] for k in sorted(children, key=lambda k: (k is None, k))]
    parts = divide(budget, [weights[level].get(g[0].path[level], 1.0) for g in groups],
                   [sum(int(x.tokens * least) for x in g) for g in groups],
                   [sum(int(x.tokens * most) for x in g) for g in groups])
    for group, part in zip(groups, parts):
        allot(group, part, weights, least, most, level + 1)


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Sequence[Mapping[str, float]], budget: float = 1.0,
                least_epochs: float = 0.0, most_epochs: float = 4.0, seed: int = 0, text_column: str = "text") -> DataFrame:
    """The chosen rows of ``docs`` with ``mix_epoch`` (from 0), ``mix_tokens`` (words of
    the row) and ``mix_taken``, the words that count towards the budget.

    ``levels`` names the tree's levels from the top, ``weights`` holds the weights of
    each level's values, and ``budget`` is a multiple of all words there are. A source
    gives between ``least_epochs`` and ``most_epochs`` times its words. NULL is a value
    like any other at every level. Only the last document of a prefix is taken in part.
    Texts without words are never chosen, unless their source is taken whole. Equal
    rows are separate documents. Columns named ``mix_...`` are replaced.

    One row per source reaches the driver. The end of each prefix is found by summing
    tokens over ever finer ranges of the random order, so no task sorts a whole source.
    """
    spark = docs.sparkSession
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    leaf = F.to_json(F.array(*[F.coalesce(F.to_json(F.struct(c.cast("string").alias("v"))), F.lit("{}")) for c in levels.values()]))
    identity = F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"])
    marked = docs.withColumns({"mix_leaf": leaf, "mix_id": identity,
                               "mix_tokens": F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long")})
    names = [f"mix_level{i}" for i in range(len(levels))]
    narrow = stage(marked.select("mix_leaf", "mix_id", "mix_tokens",
                                 *[c.cast("string").alias(n) for c, n in zip(levels.values(), names)]), "mix-tokens")
    rows = narrow.groupBy("mix_leaf", *names).agg(F.sum("mix_tokens").alias("tokens")).collect()
    leaves = {r["mix_leaf"]: Leaf(tuple(r[n] for n in names), r["tokens"]) for r in rows}
    if not leaves:
        return marked.select(*docs.columns, F.lit(0).alias("mix_epoch"), "mix_tokens", F.col("mix_tokens").alias("mix_taken"))
    allot(list(leaves.values()), round(budget * sum(x.tokens for x in leaves.values())), weights, least_epochs, most_epochs)

    # Per source: complete epochs, tokens of the next one, and the range of the order in which those end.
    plan = {k: [x.budget // x.tokens if x.tokens else int(least_epochs > 0), x.budget % x.tokens if x.tokens else 0, 0, 0]
            for k, x in leaves.items()}
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "mix_epoch", "mix_id"), 1)
    last = narrow.join(_table(spark, [(k, v[0]) for k, v in plan.items() if v[1]], "mix_leaf string, mix_epoch long"), "mix_leaf")
    last = stage(last.select("mix_leaf", order.alias("at"), "mix_tokens"), "mix-order")
    shift, open_ = 63, {k for k, v in plan.items() if v[1]}
    while open_ and shift > 0:
        width = min(SPLIT_BITS, shift)
        starts = _table(spark, [(k, plan[k][2]) for k in open_], "mix_leaf string, start long")
        inside = last.join(starts, "mix_leaf").where(
            F.lit(True) if shift == 63 else F.shiftright("at", shift) == F.shiftright("start", shift))
        part = F.shiftright("at", shift - width)
        sums = defaultdict(list)
        for r in inside.groupBy("mix_leaf", part.alias("part")).agg(F.sum("mix_tokens").alias("tokens"), F.count("*").alias("n")).collect():
            sums[r["mix_leaf"]].append((r["part"], r["tokens"], r["n"]))
        shift -= width
        for k in list(open_):
            for where, tokens, n in sorted(sums[k]):
                plan[k][2:] = where << shift, ((where + 1) << shift) - 1
                if plan[k][1] <= tokens:
                    if n == 1:
                        open_.discard(k)
                    break
                plan[k][1] -= tokens
    cuts = _table(spark, [(k, *v) for k, v in plan.items()], "mix_leaf string, whole long, rest long, start long, stop long")
    epochs = marked.join(cuts, "mix_leaf").withColumn(
        "mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole")))).withColumn("at", order)
    full = (F.col("mix_epoch") < F.col("whole")) | (F.col("rest") > 0) & (F.col("at") < F.col("start"))
    chosen = epochs.where(full | (F.col("rest") > 0) & (F.col("at") <= F.col("stop"))).withColumn("edge", ~full)
    columns = [*docs.columns, F.col("mix_epoch").cast("int").alias("mix_epoch"), "mix_tokens"]
    before = F.coalesce(F.sum("mix_tokens").over(Window.partitionBy("mix_leaf").orderBy("at", "mix_id").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    edge = chosen.where("edge").withColumn("mix_taken", F.least("mix_tokens", F.col("rest") - before)).where("mix_taken > 0")
    return chosen.where(~F.col("edge")).select(*columns, F.col("mix_tokens").alias("mix_taken")).union(
        edge.select(*columns, "mix_taken"))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """One row per source, broadcast while there are few."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_LEAVES else table


def source_levels() -> dict[str, Column]:
    """Domain, language and source. Sources are numbered; the lower ten are web crawls."""
    number = F.regexp_extract("source", r"(\d+)$", 1)
    domain = F.when(number == "", "other").when(F.length(number) == 1, "web").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


WEIGHTS = ({"web": 1.0, "curated": 1.0}, {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}, {})


def run_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """The documents chosen for a mix as large as the corpus, by epoch."""
    docs = read_table(spark, tables, "documents")
    return mix_sources(docs, source_levels(), WEIGHTS).select("doc_id", "lang", "source", "mix_epoch", "mix_tokens", "mix_taken")
