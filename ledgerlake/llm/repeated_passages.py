"""Removing word passages that an earlier document already holds.

Windows of consecutive words are compared exactly without shipping each one:
neighbouring windows that share a minimiser (their smallest word triple by hash)
travel as one packed string to the minimiser's bucket, where they are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.storage import corpus_table
from ledgerlake.llm.words import SPACE, find_words, mix, split_words, steps, text_bytes

#: Consecutive words that make a minimiser; single words would crowd a few buckets.
TRIPLE = 3
#: Packed text that a task gathers before it hands on its buckets.
PACK_BYTES = 32 << 20
#: Stands for a missing id: larger than every id, so it never wins a passage.
NO_ID = 2**63 - 1
#: One packed string: document, digest of its text, first window, windows, bytes.
RUN = np.dtype([("doc", "<i8"), ("tag", "<u4"), ("first", "<i4"), ("windows", "<i4"), ("bytes", "<i4")])
CODEC = pa.Codec("zstd", compression_level=6)
CUT = T.StructType().add("text", T.StringType()).add("n_words", T.LongType()).add("n_removed", T.LongType())
PACKED = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("runs", pa.int32()),
                    ("size", pa.int64()), ("packed", pa.binary())])


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on (the last few are unused)."""
    out = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        out[:len(hashes) - i] = out[:len(hashes) - i] * np.uint64(0xD6E8FEB86659FD93) + hashes[i:]
    return mix(out)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each position on."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:len(out) - step] = np.minimum(out[:len(out) - step], out[step:])
        done += step
    return out


def _runs(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Minimiser, header and packed words of each run of windows in some texts."""
    words = find_words(batch.column("text"))
    sizes = np.diff(words.first)
    owner = np.repeat(np.arange(len(sizes)), np.maximum(sizes - width + 1, 0))
    if not len(owner):
        return np.zeros(0, np.uint64), np.zeros(0, RUN), []
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    window = words.first[owner] + place
    least = _smallest(_joined(words.hashes(), TRIPLE), width - TRIPLE + 1)[window]
    change = np.ones(len(owner), bool)
    change[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(change)
    count = np.diff(np.append(at, len(owner)))
    # one blank after each word, whatever stood there
    keep = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(keep, words.starts, 1)
    np.add.at(keep, np.minimum(words.ends + 1, len(words.data)), -1)
    keep = np.cumsum(keep[:-1]) > 0
    shift = np.concatenate([[0], np.cumsum(keep)])
    plain = np.where(SPACE[words.data], np.uint8(32), words.data)[keep].tobytes()
    start = shift[words.starts[window[at]]]
    end = shift[words.ends[window[at] + count + width - 2]]
    text = [plain[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
    head = np.zeros(len(at), RUN)
    head["doc"] = batch.column("doc_id").to_numpy()[owner[at]]
    head["tag"] = batch.column("tag").to_numpy()[owner[at]]
    head["first"], head["windows"], head["bytes"] = place[at], count, end - start
    return least[at], head, text


def _pack(width: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def blob(bucket: int, settled: bool, head: np.ndarray, text: list[bytes]) -> tuple:
        # column by column, which compresses better than run by run
        raw = b"".join([*(head[name].tobytes() for name in RUN.names), *text])
        return bucket, settled, len(head), len(raw), CODEC.compress(raw, asbytes=True)

    def rows(parts: list) -> pa.RecordBatch:
        least, head = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        text = [t for p in parts for t in p[2]]
        bucket = (least >> np.uint64(20)) % np.uint64(buckets)
        order = np.lexsort((head["doc"], least, bucket))
        out, settled = [], []
        for key, group in groupby(order.tolist(), bucket.tolist().__getitem__):
            first: dict[bytes, int] = {}
            open_runs = []
            for i in group:
                # a copy within this task is settled here: the smallest id speaks for it
                doc = int(head["doc"][i])
                (open_runs if first.setdefault(text[i], doc) == doc else settled).append(i)
            out.append(blob(key, False, head[open_runs], [text[i] for i in open_runs]))
        if settled:
            out.append(blob(int(bucket[settled[0]]), True, head[settled], []))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), PACKED.types, strict=True)],
                               schema=PACKED)

    parts, held = [], 0
    for batch in steps(batches):
        parts.append(_runs(batch, width))
        held += int(parts[-1][1]["bytes"].sum())
        if held > PACK_BYTES:
            yield rows(parts)
            parts, held = [], 0
    if held:
        yield rows(parts)


def _later_windows(width: int, head: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of one bucket that a document with a smaller id also has.

    Returns each window's run and whether it is such a repeat.  Hashes only sort
    the windows; those that meet another document's are compared as text.
    """
    words = split_words(text, np.concatenate([[0], np.cumsum(head["bytes"])]))
    run = np.repeat(np.arange(len(head)), head["windows"])
    place = np.arange(len(run)) - np.searchsorted(run, run)
    window = words.first[run] + place
    key, doc = _joined(words.hashes(), width)[window], head["doc"][run]
    order = np.lexsort((doc, key))
    new = np.ones(len(order), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    lowest = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    shared = np.zeros(new.sum(), bool)
    shared[(np.cumsum(new) - 1)[doc[order] != lowest]] = True
    check = order[shared[np.cumsum(new) - 1]]
    begin, end = words.starts[window[check]].tolist(), words.ends[window[check] + width - 1].tolist()
    first: dict[bytes, int] = {}
    raw, later = text.tobytes(), np.zeros(len(run), bool)
    later[check] = [first.setdefault(raw[a:b], d) != d
                    for a, b, d in zip(begin, end, doc[check].tolist(), strict=True)]
    return run, later


def _spans(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges to remove, from blobs that arrive sorted by bucket."""
    def rows(head: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
        begin = head["first"].astype(np.int64) + start
        return pa.record_batch(
            [pa.array(head["doc"]), pa.array(head["tag"].astype(np.int64)), pa.array(begin),
             pa.array(begin + windows + width - 1)], ["id", "tag", "begin", "end"])

    blobs = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(blobs, lambda row: row["bucket"]):
        heads, texts = [], []
        for row in group:
            raw, at = CODEC.decompress(row["packed"], row["size"], asbytes=True), 0
            head = np.empty(row["runs"], RUN)
            for name in RUN.names:
                head[name] = np.frombuffer(raw, RUN[name], len(head), at)
                at += head[name].nbytes
            if row["settled"]:
                yield rows(head, np.zeros(len(head), np.int64), head["windows"])
            else:
                heads.append(head)
                texts.append(np.frombuffer(raw, np.uint8, offset=at))
        if heads:
            head = np.concatenate(heads)
            run, later = _later_windows(width, head, np.concatenate(texts))
            edge = np.ones(len(run) + 1, bool)
            edge[1:-1] = (later[1:] != later[:-1]) | (run[1:] != run[:-1])
            at = np.flatnonzero(edge)
            begin, count = at[:-1][later[at[:-1]]], np.diff(at)[later[at[:-1]]]
            yield rows(head[run[begin]], begin - np.searchsorted(run, run[begin]), count)


def _cut(batch: pa.RecordBatch) -> pa.StructArray:
    """Texts without the words in their spans; the rest stays as written."""
    data, offsets = text_bytes(batch.column("text"))
    words = split_words(data, offsets)
    spans = batch.column("spans")
    owner = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    change = np.zeros(len(words.starts) + 1, np.int64)
    for name, by in (("begin", 1), ("end", -1)):
        np.add.at(change, words.first[owner] + spans.flatten().field(name).to_numpy(), by)
    removed = np.cumsum(change[:-1]) > 0
    # a removed word takes the blanks up to the next word or the text's end with it
    owner = np.repeat(np.arange(len(spans)), np.diff(words.first))
    until = np.minimum(np.append(words.starts[1:], len(data)), offsets[owner + 1])
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, words.starts[removed], 1)
    np.add.at(change, until[removed], -1)
    keep = np.cumsum(change[:-1]) == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    text = pa.Array.from_buffers(pa.large_string(), len(spans),
                                 [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[keep])])
    total = np.concatenate([[0], np.cumsum(removed)])
    return pa.StructArray.from_arrays(
        [text.cast(pa.string()), pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first]))],
        ["text", "n_words", "n_removed"])


@F.arrow_udf(CUT)
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    batch = pa.record_batch([text, spans], ["text", "spans"])
    parts = [_cut(part) for part in steps(iter([batch]))]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
        [("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def repeated_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Word ranges covered by a ``width``-word window that starts in an earlier document too.

    Earlier means a smaller ``doc_id``.  Returns ``id``, ``tag`` (crc32 of the
    text, to tell apart rows that share an id), ``begin`` and ``end`` (word
    positions, end excluded); ranges of one document can overlap.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("tag"), "text")
    return (keyed.mapInArrow(partial(_pack, width, 8 * partitions),
                             "bucket int, settled boolean, runs int, size long, packed binary")
            .repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(partial(_spans, width), "id long, tag long, begin long, end long"))


def without_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` without the words of passages that an earlier document holds.

    Returns struct ``row`` (the columns of ``docs``, whatever their names),
    ``text`` (without those words and the blanks after them), ``n_words`` and
    ``n_removed``.  All windows are judged on the input.  NULL and short texts
    have no windows and stay as they are; a row without an id gives way to every
    other and takes nothing from them; exact repeats of a row stay equal.
    """
    spans = (repeated_spans(docs, width).groupBy("id", "tag")
             .agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("tag"))
    cut = rows.join(spans, ["id", "tag"], "left").withColumn("cut", without_spans("row.text", "spans"))
    return cut.select("row", F.when(F.col("row.text").isNotNull(), F.col("cut.text")).alias("text"),
                      "cut.n_words", "cut.n_removed")


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and a digest of the words kept, for 13-word passages."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
