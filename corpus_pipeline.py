"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and,
but for the last, returns the columns of ``docs`` for the documents it keeps.  Store a
stage's result before the next stage begins: that one deletes the working tables that the
stages before it made, unless its ``docs`` still read them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.benchmark_leaks import with_leaks
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import packed_sequences
from ledgerlake.llm.quality import judged_documents
from ledgerlake.llm.repeated_passages import without_repeated_passages
from ledgerlake.llm.storage import corpus_table, recorded, stored, without_unread
from ledgerlake.llm.tokens import tokenizer_text

#: Shortest passage, in words, that is cut from all documents but the first.
PASSAGE_WORDS = 50


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Folders of the working tables that stages have made and no later stage has deleted.
_working: list[str] = []


def tidy(stage: Stage) -> Stage:
    """The stage, which first deletes what earlier ones no longer need."""
    @wraps(stage)
    def after_others(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        _working[:] = without_unread(spark, _working, docs)
        with recorded(_working):
            return stage(spark, docs, data_dir)

    return after_others


@tidy
def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from acceptable domains."""
    return judged_documents(docs).filter("kept").select("row.*")


@tidy
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words are all kept.

    Every row is judged by its own text, also where ids are missing or shared.
    The smallest id stands for its group, a row without an id only if none has one.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")), "rows")
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("row_id"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    kept = (rows.select("row_id", "row.doc_id").join(groups, "row_id").groupBy("component_id")
            .agg(first.alias("first")).select(F.col("first.row_id").alias("row_id")))
    return rows.join(kept, "row_id", "left_semi").select("row.*")


@tidy
def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing left go."""
    cut = without_repeated_passages(docs, PASSAGE_WORDS).filter("n_words = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row.text"))
    return cut.withColumn("row", F.col("row").withField("text", text)).select("row.*")


@tidy
def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return with_leaks(docs, corpus_table(spark, data_dir, "benchmark")).filter(F.size("leaks") == 0).select("row.*")


@tidy
def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 2048."""
    return packed_sequences(docs, tokenizer_text("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmark leaks", unseen_by_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next reads it."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
