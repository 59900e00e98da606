"""Packing documents into training sequences of one length, with little padding.

Documents are cut where they fill whole sequences; what remains of them is
spread over further sequences by Karmarkar-Karp differencing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import corpus_table
from ledgerlake.llm.tokens import ENCODE_BYTES, checksums, encoder, tokenizer_text
from ledgerlake.llm.words import lists, release_memory, steps

LENGTH = 2048
#: Longest piece that is balanced; several fit a sequence, so sums come out even.
PIECE = LENGTH // 4
#: Pieces that are balanced together.
POOL = 2048
END_ID = 1
COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "ids_crc32"]


def _merge(a: list, b: list, count: int) -> list:
    """Join two partial partitions, the fullest windows of one with the emptiest of the other."""
    free = count - len(b)
    b = b[::-1]
    both = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[free:], b, strict=False)]
    return sorted(a[:free] + both + b[len(both):], key=lambda window: -window[0])


def balanced(sizes: list[int], count: int) -> list[tuple[int, list[int]]]:
    """``count`` windows at most, near-equal in size: each window's sum and item numbers.

    Every item begins as a partition of its own.  The two partitions with the
    largest differences between their windows are merged so that these cancel.
    """
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        merged = _merge(a[2], b[2], count)
        low = merged[-1][0] if len(merged) == count else 0
        heapq.heappush(heap, (low - merged[0][0], a[1], merged))
    windows = []
    for total, tree in heap[0][2] if heap else []:
        items, stack = [], [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack += node
            else:
                items.append(node)
        windows.append((total, items))
    return windows


def fitted(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balanced windows of at most ``capacity``; their number rises until all fit."""
    count = -(-sum(sizes) // capacity)
    while (windows := balanced(sizes, count)) and max(total for total, _ in windows) > capacity:
        count += 1
    return [items for _, items in windows]


def packed_sequences(docs: DataFrame, definition: str, end_id: int = END_ID, length: int = LENGTH) -> DataFrame:
    """Token pieces of all documents, each with its place in a sequence.

    Per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence (gapless from 0),
    ``ids`` and their checksum ``ids_crc32``.  A NULL or empty text is its end id alone; repeated rows and rows
    without an id are packed like all others.  Sequences never span tasks, so
    nothing is shuffled and a lost task is simply packed again.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence, pool = encoder(definition).encode, TaskContext.get().partitionId() << 32, []

        def rows(pieces: list) -> pa.RecordBatch:
            columns = list(zip(*(p[:6] for p in pieces), strict=True))
            first = np.cumsum([0, *columns[2]])
            ids = lists(np.concatenate([p[6] for p in pieces]), first, pa.int32())
            return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), ids, checksums(ids)], COLUMNS)

        def settled() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in fitted([p[2] for p in pool], length):
                offset = 0
                for i in sorted(window):
                    doc, start, size, tokens, ids = pool[i]
                    out.append((doc, start, size, tokens, sequence, offset, ids))
                    offset += size
                sequence += 1
            pool.clear()
            return rows(out)

        for batch in steps(batches, size=ENCODE_BYTES):
            ids, first = encode(batch.column("text"), end_id)
            ids, full = ids.view(np.int32), []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), first.tolist(), first[1:].tolist(), strict=False):
                whole = (b - a) // length * length
                for at in range(0, whole, length):
                    full.append((doc, at, length, b - a, sequence, 0, ids[a + at:a + at + length]))
                    sequence += 1
                for at in range(whole, b - a, PIECE):
                    pool.append((doc, at, min(PIECE, b - a - at), b - a, ids[a + at:min(b, a + at + PIECE)]))
                if len(pool) >= POOL:
                    yield settled()
            if full:
                yield rows(full)
        if pool:
            yield settled()
        release_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>, "
        "ids_crc32 long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = packed_sequences(corpus_table(spark, data_dir, "documents"), tokenizer_text("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
