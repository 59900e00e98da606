"""Token counts of documents without encoding any document.

A text's tokens are those of its words, so each distinct word of the corpus is
encoded once and a document's count is the sum over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import corpus_table, stored
from ledgerlake.llm.tokens import BATCH, tokenizer_text
from ledgerlake.llm.word_sums import document_sums, word_counts
from ledgerlake.llm.words import text_bytes

CONTEXT = 2048


def text_size(column: pa.Array) -> np.ndarray:
    return np.diff(text_bytes(column)[1]).astype(np.float64)


def token_counts(docs: DataFrame, definition: str, limit: int = CONTEXT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    ``definition`` is a tokenizer that drops white space, so that no token spans
    two words.  A NULL or empty text has no tokens; repeated rows are counted
    each; very long texts are never encoded as a whole.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        for batch in (b.slice(i, BATCH) for b in batches for i in range(0, len(b), BATCH)):
            found = tokenizer.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
            yield pa.record_batch([*batch.columns, pa.array([float(len(e)) for e in found], pa.float64())],
                                  ["word", "n", "n_tokens"])

    table = stored(word_counts(docs).mapInArrow(pieces, "word string, n long, n_tokens double"), "pieces")
    counts = document_sums(docs, table, ["n_tokens"], extra={"n_bytes": text_size})
    return counts.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"),
                         F.col("n_tokens").cast("long").alias("n_tokens"), (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a 2048-token context."""
    return token_counts(corpus_table(spark, data_dir, "documents"), tokenizer_text("word_bpe_49k.json"))
