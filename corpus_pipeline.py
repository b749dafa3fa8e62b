"""From raw documents to token shards in training order.

Each stage takes all documents its predecessor kept and returns the columns of
documents; the last one writes the shards and returns where every sequence lies.
Stages work on any row: NULL ids or texts, repeated rows and further columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import contaminated
from tidewater.llm.language_id import UNKNOWN, fit_languages, identify_languages
from tidewater.llm.mixing import WEIGHTS, mix_sources, source_levels
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.staging import stage
from tidewater.llm.training_order import materialise
from tidewater.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.35


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a hash of each row in a column of a free name."""
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64(*docs.columns)), name


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages that label others; texts without a letter go.

    When no document has a language label, all of them stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = identify_languages(keyed, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies; documents without words all stay."""
    keyed, key = with_row_key(docs)
    kept = stage(near_duplicates(keyed, key).where(F.col(key) == F.col("component_id")).select(key).distinct(), "kept")
    first = F.row_number().over(Window.partitionBy(key).orderBy("text"))
    numbered = keyed.join(kept, key).select(F.struct(*docs.columns).alias("row"), first.alias("n"))
    return numbered.where("n = 1").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item, exact or edited."""
    keyed, key = with_row_key(docs)
    found = stage(contaminated(keyed, read_table(spark, tables, "benchmark"), key).select(key).distinct(), "leaks")
    return keyed.join(found, key, "left_anti").drop(key)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """As many words as there are, shared out by the weights of domains, languages and sources.

    Sources above their weight give a random part of their documents, and those below
    it repeat theirs, up to four times in all.
    """
    return mix_sources(docs, source_levels(), WEIGHTS).select(*docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token shards in training order; one row per sequence."""
    return materialise(docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("training order", training_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
