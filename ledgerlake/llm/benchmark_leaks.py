"""Benchmark items that training documents repeat, word for word or rephrased.

TF-IDF vectors of the items span a latent space, found by a randomised singular
value decomposition.  Short passages of every document are projected into it and
compared by cosine; likely pairs are checked for a long common subsequence of
words and, where wording differs, for the item's answer.  Word-for-word copies
are also found by the item's rarest word, however short the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.storage import corpus_table
from ledgerlake.llm.words import Words, find_words, steps

#: Items searched in one pass over the documents; a larger benchmark takes several.
ITEMS = 2000
#: Dimensions of the latent space, and directions drawn beyond them.
RANK, SPARE = 128, 16
#: Words in half a passage; passages overlap by a half.
HALF = 16
#: Words whose vectors are added in one step, few enough for a core's cache.
SUM_STEP = 1 << 12
#: Cosine from which a passage is checked against an item.
CANDIDATE = 0.65
#: Shares of an item's words, in order, that show a copy, or with its answer a paraphrase.
COPY, PARAPHRASE = 0.8, 0.6
#: Closing words of an item that count as its answer.
ANSWER = 5

LEAKS = T.ArrayType(T.StructType().add("item_id", T.LongType()).add("cosine", T.DoubleType())
                    .add("common", T.DoubleType()))


@dataclass
class Items:
    """One pass's benchmark items: word hashes, latent space, item vectors and rarest words."""

    ids: list[int]
    words: list[np.ndarray]
    vocabulary: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)
    vectors: np.ndarray = field(init=False)
    rarest: np.ndarray = field(init=False)  # position in each item

    def __post_init__(self) -> None:
        self.vocabulary = np.unique(np.concatenate(self.words))


def folded_words(column: pa.Array) -> Words:
    """Words in lower case, accented letters included."""
    return find_words(pc.utf8_lower(column))


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in the vocabulary, and where."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    here = np.flatnonzero(vocabulary[at] == hashes)
    return here, at[here]


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Half-passage number of every word, and the text that each half belongs to."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    halves = -(-np.diff(words.first) // HALF)
    begin = np.concatenate([[0], np.cumsum(halves)])
    return begin[owner] + (np.arange(len(owner)) - words.first[owner]) // HALF, np.repeat(np.arange(len(halves)), halves)


def rarity(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse frequency of each vocabulary word among the half-passages of all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in steps(batches):
            words = folded_words(batch.column("text"))
            half, owner = _passages(words)
            here, at = _places(vocabulary, words.hashes())
            pairs = np.unique(half[here] * len(vocabulary) + at)
            n[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            n[-1] += len(owner)
        yield pa.record_batch([pa.array(range(len(n)), pa.int32()), pa.array(n)], ["word", "n"])

    n = np.zeros(len(vocabulary) + 1)
    for word, count in (docs.select("text").mapInArrow(counted, "word int, n long")
                        .groupBy("word").agg(F.sum("n")).collect()):  # one row per word of the items
        n[word] = count
    return np.log((n[-1] + 1) / (n[:-1] + 1)) + 0.1


def _summed(items: DataFrame, found: Items, idf: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """``A' A onto`` for the items' TF-IDF matrix A, summed over Spark's tasks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(onto.shape, np.float64)
        for batch in steps(batches):
            words = folded_words(batch.column("text"))
            hashes = words.hashes()
            for a, b in zip(words.first, words.first[1:], strict=False):
                at, n = np.unique(_places(found.vocabulary, hashes[a:b])[1], return_counts=True)
                row = n * idf[at]
                total[at] += np.outer(row, row @ onto[at])
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = items.select("text").mapInArrow(partial, "total binary").toLocalIterator()
    return sum(np.frombuffer(p["total"]).reshape(onto.shape) for p in parts)


def latent_space(items: DataFrame, found: Items, idf: np.ndarray) -> None:
    """Fill in the rarest words, and the word weights and item vectors by randomised SVD."""
    found.rarest = np.array([np.argmax(idf[np.searchsorted(found.vocabulary, w)]) for w in found.words])
    size = min(RANK + SPARE, len(found.vocabulary))
    start = np.random.default_rng(7).standard_normal((len(found.vocabulary), size))
    basis = np.linalg.qr(_summed(items, found, idf, start))[0]
    basis = np.linalg.qr(_summed(items, found, idf, basis))[0]
    values, turn = np.linalg.eigh(basis.T @ _summed(items, found, idf, basis))
    basis = basis @ turn[:, np.argsort(-values)[:RANK]]
    found.weights = (basis * idf[:, None]).astype(np.float32)
    vectors = np.array([found.weights[np.searchsorted(found.vocabulary, w)].sum(axis=0) for w in found.words])
    found.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    best = np.zeros(len(b) + 1, np.int64)
    for word in a:
        step = best.copy()
        step[1:] = np.maximum(best[1:], best[:-1] + (b == word))
        best = np.maximum.accumulate(step)
    return int(best[-1])


def _copies(items: Items, first: np.ndarray, hashes: np.ndarray, here: np.ndarray,
            at: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, item and first word of every word-for-word copy; ``at`` are the vocabulary words ``here``."""
    rarest = np.searchsorted(items.vocabulary, [w[i] for w, i in zip(items.words, items.rarest, strict=True)])
    wanted = np.zeros(len(items.vocabulary), bool)
    wanted[rarest] = True
    here, at = here[wanted[at]], at[wanted[at]]
    order = np.argsort(at, kind="stable")
    here, at = here[order], at[order]
    low, high = (np.searchsorted(at, rarest, side) for side in ("left", "right"))
    for k in np.flatnonzero(high > low):
        item, place = items.words[k], here[low[k]:high[k]]
        text, start = np.searchsorted(first, place, "right") - 1, place - items.rarest[k]
        same = (start >= first[text]) & (start + len(item) <= first[text + 1])
        for i, word in enumerate(item):
            text, start = text[same], start[same]
            if not len(start):
                break
            same = hashes[start + i] == word
        else:
            yield from ((t, k, s) for t, s in zip(text[same].tolist(), start[same].tolist(), strict=True))


def _leaks(items: Items, column: pa.Array) -> list[list[dict]]:
    words = folded_words(column)
    hashes = words.hashes()
    half, owner = _passages(words)
    here, at = _places(items.vocabulary, hashes)
    sums = np.zeros((len(owner) + 1, items.weights.shape[1]), np.float32)
    for i in range(0, len(here), SUM_STEP):
        part = half[here[i:i + SUM_STEP]]
        edge = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums[part[edge]] += np.add.reduceat(items.weights[at[i:i + SUM_STEP]], edge)
    passage = sums[:-1].copy()
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    passage[inner] += sums[inner + 1]
    passage /= np.maximum(np.linalg.norm(passage, axis=1, keepdims=True), 1e-9)
    out: list[dict[int, dict]] = [{} for _ in range(len(words.first) - 1)]
    for i in range(0, len(passage), 1 << 12):
        cosine = passage[i:i + (1 << 12)] @ items.vectors.T
        for p, k in zip(*np.nonzero(cosine >= CANDIDATE), strict=True):
            text, item = owner[i + p], items.words[k]
            if items.ids[k] in out[text]:
                continue
            begin = words.first[text] + HALF * (i + p - np.searchsorted(owner, text))
            near = hashes[max(words.first[text], begin - len(item)):min(words.first[text + 1], begin + 2 * HALF + len(item))]
            if np.isin(item, near).mean() < PARAPHRASE:  # then no subsequence is long enough
                continue
            share = common_words(item, near) / len(item)
            answered = np.isin(item[-ANSWER:], near).mean() >= COPY
            if share >= COPY or share >= PARAPHRASE and answered:
                out[text][items.ids[k]] = {"item_id": items.ids[k], "cosine": float(cosine[p, k]), "common": share}
    for text, k, start in _copies(items, words.first, hashes, here, at):
        if items.ids[k] not in out[text]:
            cosine = float(passage[half[start]] @ items.vectors[k])
            out[text][items.ids[k]] = {"item_id": items.ids[k], "cosine": cosine, "common": 1.0}
    return [list(found.values()) for found in out]


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with the benchmark items that it repeats.

    Returns struct ``row`` (all columns of ``docs``, whatever their names) and
    ``leaks``: ``item_id``, best ``cosine`` and the share of the item's words
    found in order (``common``).  Case is ignored.  NULL and empty texts have no
    leaks, items without words are not searched for, and repeated items and rows
    are all reported.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    passes = -(-items.count() // ITEMS)
    texts, leaks = docs.select("text"), F.array().cast(LEAKS)
    for i in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        rows = chosen.toArrow()
        if not len(rows):
            continue
        words = folded_words(rows.column("text").combine_chunks())
        hashes = words.hashes()
        found = Items(rows.column("item_id").to_pylist(),
                      [hashes[a:b] for a, b in zip(words.first, words.first[1:], strict=False)])
        latent_space(chosen, found, rarity(texts, found.vocabulary))
        leaks = F.concat(leaks, _search(docs.sparkSession, found)(F.col("row.text")))
    return docs.select(F.struct("*").alias("row")).select("row", leaks.alias("leaks"))


def _search(spark: SparkSession, items: Items):
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(LEAKS)
    def search(text: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64())]))
        parts = steps(iter([pa.record_batch([text], ["text"])]))
        return pa.array([found for part in parts for found in _leaks(shared.value, part.column("text"))], kind)

    return search


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it repeats."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return (with_leaks(docs, corpus_table(spark, data_dir, "benchmark"))
            .select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))
