"""Stretches of text that repeat themselves with a fixed period, and texts without them.

A stretch of at least four periods matches itself one period further on.  The shortest
such match for a period gives the length of the word sequences (seeds) to look for; where
one occurs again, the distance is a candidate period, and comparing words outwards from
there gives the whole stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.words import SPACE, Words, find_words, mix, steps

#: A run has at least this many words, and this many times its period.
MIN_WORDS = 6
MIN_PERIODS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("text", pa.string())])
RESULT = T.StructType().add("n_words", T.LongType()).add("runs", T.ArrayType(
    T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))).add("text", T.StringType())
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_numbers(words: Words) -> np.ndarray:
    """A number per word, equal for equal words only."""
    joined = np.zeros(len(words.starts) + 1, np.int64)
    np.cumsum(words.ends - words.starts, out=joined[1:])
    plain = words.data[~SPACE[words.data]]
    text = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(joined), pa.py_buffer(plain)])
    return text.dictionary_encode().indices.to_numpy()


def next_equal(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position pairs of each hash and its next occurrence.  One sort of hash and position
    packed together; hashes cut short for it can only meet by accident."""
    bits = np.uint64(int(at[-1]).bit_length())
    packed = np.sort(hashes >> bits << bits | at.astype(np.uint64))
    equal = np.flatnonzero(packed[1:] >> bits == packed[:-1] >> bits)
    place = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return place[equal], place[equal + 1]


def seeds(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (period, position) at which a match of a text with itself may begin.

    Periods from p to 2p - 1 share seeds as long as the shortest match of period p, which
    is no shorter than any of these periods.  Inside a run such a seed occurs again
    after exactly one period, so only the next occurrence counts.
    """
    sizes = np.diff(first)
    codes = mix(numbers.astype(np.uint64) + np.uint64(1))
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    found, width, joined, period = [np.zeros((0, 2), np.int64)], 1, codes, 1
    while (shortest := max(MIN_WORDS, MIN_PERIODS * period)) <= sizes.max(initial=0):
        length = shortest - period
        while 2 * width <= length:  # hash of twice as many words from each position on
            joined = _followed(joined, joined, width)
            width *= 2
        seed = joined if width == length else _followed(joined, joined, length - width)
        at = np.flatnonzero(np.repeat(sizes >= shortest, sizes))
        at = at[at + length <= first[owner[at].astype(np.int64) + 1]]
        here, there = next_equal(mix(seed[at] + owner[at] * _STEP), at)
        near = (there - here >= period) & (there - here < 2 * period)
        found.append(np.stack([there - here, here], 1)[near])
        period *= 2
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    # a seed right after another of the same period lies in the same match
    again = np.zeros(len(rows), bool)
    again[1:] = (rows[1:] == rows[:-1] + [0, 1]).all(1)
    return rows[~again]


def _followed(left: np.ndarray, right: np.ndarray, by: int) -> np.ndarray:
    """Hash of what ``left`` has at each position and ``right`` has ``by`` further on."""
    out = left * _STEP
    out[:len(out) - by] += right[by:]
    return mix(out)


def _match_end(numbers: np.ndarray, at: int, lag: int, end: int) -> int:
    """First position from ``at`` on where the text differs from itself ``lag`` further on."""
    size = 64
    while at < end:
        to = min(at + size, end)
        differs = numbers[at:to] != numbers[at + lag:to + lag]
        if differs.any():
            return at + int(differs.argmax())
        at, size = to, 2 * size
    return end


def find_runs(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, period), by start, then period; ``first`` holds the
    texts' bounds.  ``covered`` keeps, per period, how far the text has been compared."""
    found, covered = [], {}
    back = numbers[::-1]
    for lag, at in seeds(numbers, first).tolist():
        if at < covered.get(lag, 0):
            continue
        text = int(np.searchsorted(first, at, "right"))
        low, high = int(first[text - 1]), int(first[text])
        end = _match_end(numbers, at, lag, high - lag)
        # backwards, the same comparison runs over the reversed text
        begin = len(numbers) - _match_end(back, len(numbers) - at - lag, lag, len(numbers) - low - lag) - lag
        covered[lag] = end
        if end + lag - begin >= max(MIN_WORDS, MIN_PERIODS * lag):
            found.append((begin, end + lag - begin, lag))
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _collapsed(texts: pa.Array) -> pa.StructArray:
    words = find_words(texts)
    runs = find_runs(word_numbers(words), words.first)
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    # each kept word with one blank behind it, then without the last blank of a text
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    lengths = (words.ends - words.starts)[kept] + 1
    ends = np.cumsum(lengths)
    data = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[ends - 1] = False
    mark = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(mark, words.starts[kept], 1)
    np.add.at(mark, words.ends[kept], -1)
    data[inside] = words.data[np.cumsum(mark[:-1]) > 0]
    last = np.ones(len(ends), bool)
    last[:-1] = np.diff(owner[kept]) > 0
    keep = np.ones(len(data), bool)
    keep[ends[last] - 1] = False
    sizes = np.bincount(owner[kept], lengths - last, len(texts)).astype(np.int64)
    text = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])), pa.py_buffer(data[keep])])
    of = np.searchsorted(words.first, runs[:, 0], "right") - 1
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - words.first[of], runs[:, 1], runs[:, 2])],
                                      fields=list(RUN))
    bounds = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.array(np.diff(words.first)), pa.ListArray.from_arrays(bounds, rows),
                                       text.cast(pa.string())], fields=list(FOUND))


@F.arrow_udf(RESULT)
def _without_runs(texts: pa.Array) -> pa.Array:
    batch = pa.record_batch([texts], ["text"])
    parts = [_collapsed(part.column("text")) for part in steps(iter([batch]))]
    return pa.concat_arrays(parts) if parts else pa.array([], FOUND)


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``row`` with ``n_words``, ``runs`` and ``text``, the words left.

    A run is a stretch of words with smallest period p, as long as it can be, of at least
    six words and four periods; the text keeps its first period.  ``runs`` gives start (a
    word's number), length and period, by start, then period.  The words left are joined
    by single spaces.  NULL and empty texts have no words and no runs; texts may be of any
    length, and each is judged by itself, so repeated rows stay equal.
    """
    return docs.select(F.struct("*").alias("row")).withColumn("found", _without_runs("row.text")).select(
        "row", "found.n_words", "found.runs", "found.text")


def strongest(runs: Column) -> Column:
    """The run with the greatest length relative to its period; of equal ones the first."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.when(F.size(runs) < 0, runs[0]), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the strongest one, and digests of all runs and of
    the words left."""
    found = without_periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.select("row.doc_id", "runs", "text", strongest(F.col("runs")).alias("top"), lines.alias("lines"))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", "lines"), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
