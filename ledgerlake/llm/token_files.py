"""Token ids on disk: Parquet files in document order, for selective reads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import corpus_table
from ledgerlake.llm.tokens import ENCODE_BYTES, encoder, ids_crc32, tokenizer_text
from ledgerlake.llm.words import lists, steps
from ledgerlake.session import new_run_dir

#: Ids are dictionary-encoded, ascending numbers delta-encoded.  Pages are small,
#: and their index lets a reader fetch single documents or only the metadata.
FORMAT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": str(32 << 20),
          "parquet.page.size": str(64 << 10), "parquet.dictionary.page.size": str(1 << 20)}
END_ID = 2


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``doc_id`` order.

    One row per document: ``doc_id``, ``part`` (number of the file in order),
    ``start_in_part``, ``n_tokens`` and ``ids``, closed by ``end_id``.  A NULL or
    empty text has that one id.  Rows without an id come first; rows that share
    one are ordered by their text's hash, and exact repeats are all written.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(definition).encode, TaskContext.get().partitionId(), 0
        for batch in steps(batches, size=ENCODE_BYTES):
            ids, first = encode(batch.column("text"), end_id)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.full(len(batch), part, np.int32)), pa.array(before + first[:-1]),
                 pa.array(np.diff(first)), lists(ids.view(np.int32), first, pa.int32())],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            before += int(first[-1])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    (keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(encoded, "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>")
     .write.options(**FORMAT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents with ``start``, the number of ids before each in the whole set."""
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    return (files.join(F.broadcast(totals.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids, read them back and give each document's place and checksum."""
    path = f"{new_run_dir(spark, 'token_files')}/ids"
    write_token_files(corpus_table(spark, data_dir, "documents"), path, tokenizer_text("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
