"""Sums over each document's words of a value that a table gives per word.

The table has one row per distinct word of the corpus and is too large to send
to every task.  A bounded set of its most frequent words is; they settle most of
each text on the spot.  Only the remaining, rare words are shuffled and joined,
so no key of that join is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import find_words, steps

#: Most words that are sent to every task: some ten megabytes.
FREQUENT = 1 << 19

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32


def _coded(column: pa.Array, fold_case: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts as a dictionary array, and each text's first word."""
    words = find_words(column)
    data = FOLD[words.data] if fold_case else words.data
    # bytes between words become words of their own and are left out again
    edges = np.empty(2 * len(words.starts) + 1, np.int64)
    edges[0:-1:2], edges[1::2], edges[-1] = words.starts, words.ends, len(data)
    every = pa.Array.from_buffers(pa.large_binary(), 2 * len(words.starts),
                                  [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])
    return every.take(pa.array(np.arange(0, len(every), 2))).cast(pa.large_string()).dictionary_encode(), words.first


def word_counts(docs: DataFrame, fold_case: bool = False) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, size=1 << 23):
            words, _ = _coded(batch.column("text"), fold_case)
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.record_batch([words.dictionary.cast(pa.string()), pa.array(n)], ["word", "n"])

    return (docs.select("text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _frequent(table: DataFrame) -> tuple[pa.Table, int]:
    """The words with at least some power of two occurrences, ``FREQUENT`` at most."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = dict(table.groupBy(level.alias("level")).count().collect())  # at most 64 rows
    least, total = 64, 0
    while least > 0 and total + sizes.get(least - 1, 0) <= FREQUENT:
        least -= 1
        total += sizes.get(least, 0)
    return table.filter(F.col("n") >= 2**least).toArrow(), 2**least


def document_sums(docs: DataFrame, table: DataFrame, values: list[str], fold_case: bool = False,
                  extra: dict[str, Callable[[pa.Array], np.ndarray]] | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and the sum of each of ``values``.

    ``table`` (``word``, ``n`` and the double columns ``values``) should be a
    stored table, as it is read several times.  Words without a row count zero.
    ``extra`` adds double columns computed from the texts in the same pass.
    """
    extra = extra or {}
    frequent, least = _frequent(table.select("word", "n", *values))
    known = docs.sparkSession.sparkContext.broadcast(frequent.combine_chunks())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = known.value.column("word").combine_chunks().cast(pa.large_string())
        weights = [np.append(known.value.column(v).to_numpy(), 0.0) for v in values]
        for batch in steps(batches, size=1 << 22):
            words, first = _coded(batch.column("text"), fold_case)
            code = pc.index_in(words.dictionary, value_set=names).fill_null(len(names)).to_numpy()
            code = code[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
            sums = [np.diff(np.concatenate([[0.0], np.cumsum(w[code])])[first]) for w in weights]
            rare = np.flatnonzero(code == len(names))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(first)), *map(pa.array, sums),
                 *(pa.array(f(batch.column("text"))) for f in extra.values()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()),
                                          words.take(pa.array(rare)).dictionary_decode().cast(pa.string()))],
                ["doc_id", "n_words", *values, *extra, "rare"])

    doubles = "".join(f", {name} double" for name in (*values, *extra))
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        summed, f"doc_id long, n_words long{doubles}, rare array<string>")
        .withColumn("row_id", F.monotonically_increasing_id()), "sums")
    rest = (rows.select("row_id", F.explode("rare").alias("word"))
            .groupBy("row_id", "word").agg(F.count("*").alias("times"))
            .join(table.filter(F.col("n") < least), "word")
            .select("row_id", *((F.col(v) * F.col("times")).alias(v) for v in values)))
    figures = ["n_words", *extra]
    blank = [F.lit(None).cast(kind).alias(c) for c, kind in rows.dtypes if c in ("doc_id", *figures)]
    return (rows.select("row_id", "doc_id", *figures, *values)
            .union(rest.select("row_id", *blank, *values))
            .groupBy("row_id").agg(*(F.max(c).alias(c) for c in ("doc_id", *figures)),
                                   *(F.sum(v).alias(v) for v in values)).drop("row_id"))
