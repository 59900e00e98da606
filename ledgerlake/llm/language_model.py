"""Scoring texts with a word-pair model kept in a log-frequency Bloom filter.

The filter holds each word pair once per power of two that its count reaches, from
one up.  A lookup probes level by level until one is missing, so a few bits per
entry answer with the count's magnitude.  Words keep exact counts.

The model is a table that grows with the corpus, dealt into sections by hash.  Its
upper levels, as many as fit a fixed size, are broadcast and settle the frequent
words and pairs where the text is read.  Each rarer one that occurs in a chunk of texts
is sent to its section once, and its count comes back to the chunk.  So the
data on disk grows in proportion to the text, however much of it is rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import corpus_table, stored
from ledgerlake.llm.words import find_words, lists, mix, release_memory, steps, text_bytes

#: Text bytes counted in one step and scored in one chunk, and training text per section of the model.
COUNT_BYTES, SCORE_BYTES, SECTION_BYTES = 8 << 20, 2 << 20, 32 << 20
#: Fewest sections, as a power of two, so that small corpora spread over tasks too.
LEAST_BITS = 6
#: Most bytes of exact word counts and of filter levels that are sent to every worker.
WORDS_SENT, LEVELS_SENT = 32 << 20, 64 << 20
#: Filter bits and probes per pair on the lowest level.  Each level adds two bits and a
#: probe: a false answer there would be off by more, and half as many pairs reach it.
BITS, PROBES = 10, 4
#: Weight of the word pair against the single word.
PAIR_WEIGHT = 0.5
#: Stand for the start and the end of a text.  These and words have even hashes, pairs odd ones.
START, END = np.uint64(0x452821E638D01376), np.uint64(0xBE5466CF34E90C6C)
CODEC = pa.Codec("zstd", compression_level=3)
MODEL = "section long, pairs boolean, level int, n long, total long, data binary"


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and closing end, of the word before, and of both as a pair."""
    words = find_words(column)
    single = np.insert(words.hashes(fold_case=True) & ~np.uint64(1), words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    before = np.empty_like(single)
    before[1:] = single[:-1]
    before[first[:-1]] = START
    return single, before, mix(before * np.uint64(0xD6E8FEB86659FD93) + single) | np.uint64(1), first


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers as their differences in bits, byte plane by byte plane: small for sorted and for small ones."""
    bits = np.array(values).view(np.uint64)
    bits[1:] ^= bits[:-1].copy()
    return CODEC.compress(np.ascontiguousarray(bits.view(np.uint8).reshape(-1, 8).T).tobytes(), asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(CODEC.decompress(packed, n * 8, asbytes=True), np.uint8).reshape(8, n)
    return np.bitwise_xor.accumulate(np.ascontiguousarray(planes.T).reshape(-1).view(np.uint64))


def _dealt(gram: np.ndarray, bits: int) -> tuple[np.ndarray, list[int], list[slice]]:
    """The order that brings hashes to their sections, these sections, and the share of each."""
    section = (gram >> np.uint64(64 - bits)).astype(np.uint32)
    order = np.argsort(section, kind="stable")
    found, at = np.unique(section[order], return_index=True)
    edge = [*at.tolist(), len(gram)]
    return order, found.tolist(), [slice(a, b) for a, b in zip(edge, edge[1:], strict=False)]


def _counted(bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, pairs and starts in a step's texts, packed by the sections they occur in."""
    for batch in steps(batches, size=COUNT_BYTES):
        single, _, pair, first = _grams(batch.column("text"))
        kinds = [np.concatenate([single, np.full(len(first) - 1, START)]), pair]
        gram, n = map(np.concatenate, zip(*(np.unique(kind, return_counts=True) for kind in kinds), strict=True))
        order, sections, parts = _dealt(gram, bits)
        gram, n = gram[order], n[order]
        yield pa.record_batch(
            [pa.array(sections, pa.int64()), pa.array([p.stop - p.start for p in parts], pa.int64()),
             pa.array([_packed(gram[p]) for p in parts], pa.binary()),
             pa.array([_packed(n[p]) for p in parts], pa.binary())], ["section", "size", "grams", "counts"])
    release_memory()


def _bit(gram: np.ndarray, level: int, probe: int, size: np.ndarray | int) -> np.ndarray:
    """Position of an entry's ``probe``-th bit among ``size`` (under 2**32) of its level."""
    key = mix(gram + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
    key = (key + np.uint64(probe) * (key >> np.uint64(32) | np.uint64(1))) & np.uint64(0xFFFFFFFF)
    return (key * np.asarray(size, np.uint64)) >> np.uint64(32)


def _modelled(group: pa.Table) -> pa.Table:
    """A section's part of the model: per magnitude its words with their counts, per level its pairs' bits."""
    rows = group.to_pylist()
    gram, place = np.unique(np.concatenate([_unpacked(r["grams"], r["size"]) for r in rows]), return_inverse=True)
    n = np.bincount(place, np.concatenate([_unpacked(r["counts"], r["size"]) for r in rows])).astype(np.int64)
    level, pair, out = np.log2(n).astype(np.int64), gram & np.uint64(1) == 1, []
    for k in range(int(level.max()) + 1):
        word = ~pair & (level == k)
        out.append((False, k, int(word.sum()), int(n[word].sum()),
                    np.concatenate([gram[word], n[word].view(np.uint64)]).tobytes()))
        entries = gram[pair & (level >= k)]
        if len(entries):
            bits = np.zeros((len(entries) * (BITS + 2 * k) + 63) // 64 * 64, bool)
            for probe in range(PROBES + k):
                bits[_bit(entries, k, probe, len(bits))] = True
            out.append((True, k, len(entries), 0, np.packbits(bits, bitorder="little").tobytes()))
    columns = [[rows[0]["section"]] * len(out), *map(list, zip(*out, strict=True))]
    kinds = [pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    ["section", "pairs", "level", "n", "total", "data"])


def count_model(training: DataFrame) -> tuple[DataFrame, int]:
    """Counts of all words and word pairs in ``text``, as a stored table, and the bits that tell its sections.

    A row is a section's words with counts from ``2**level`` to twice that (``data``
    holds their hashes, then their counts), or its filter for pairs that occur
    ``2**level`` times or more.
    """
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_BITS, (size // SECTION_BYTES).bit_length())
    counted = training.select("text").mapInArrow(
        partial(_counted, bits), "section long, size long, grams binary, counts binary")
    return stored(counted.groupBy("section").applyInArrow(_modelled, MODEL), "model"), bits


class Lookup:
    """Counts from some rows of the model: all levels from ``words_from`` and ``pairs_from`` up."""

    def __init__(self, rows: pa.Table, bits: int, words_from: int = 0, pairs_from: int = 0) -> None:
        self.bits, self.words_from, self.pairs_from = bits, words_from, pairs_from
        words, levels = [np.zeros((2, 0), np.uint64)], {}
        for row in rows.to_pylist():
            if row["pairs"]:
                levels.setdefault(row["level"], []).append((row["section"], np.frombuffer(row["data"], np.uint8)))
            else:
                words.append(np.frombuffer(row["data"], np.uint64).reshape(2, -1))
        known = np.concatenate(words, axis=1)
        self.word, self.n = known[:, np.argsort(known[0])]
        self.levels = {}
        for level, parts in levels.items():
            parts.sort(key=lambda part: part[0])
            ends = np.cumsum([len(data) for _, data in parts])
            self.levels[level] = (np.array([section for section, _ in parts], np.uint64),
                                  np.concatenate([[0], ends]).astype(np.uint64) * np.uint64(8),
                                  np.concatenate([data for _, data in parts]))

    def words(self, gram: np.ndarray) -> np.ndarray:
        """Exact counts; below the lowest level 0 if that is all there is, else -1."""
        at = np.minimum(np.searchsorted(self.word, gram), max(len(self.word) - 1, 0))
        missing = -1.0 if self.words_from else 0.0
        return np.where(self.word[at] == gram, self.n[at], missing) if len(self.word) else np.full(len(gram), missing)

    def pairs(self, gram: np.ndarray) -> np.ndarray:
        """Counts to the nearest magnitude; below the lowest level as for words."""
        reached, live, level = np.full(len(gram), -1), np.arange(len(gram)), self.pairs_from
        while len(live) and level in self.levels:
            sections, start, data = self.levels[level]
            section = gram[live] >> np.uint64(64 - self.bits)
            at = np.minimum(np.searchsorted(sections, section), len(sections) - 1)
            here = sections[at] == section
            live, at = live[here], at[here]
            for probe in range(PROBES + level):
                bit = start[at] + _bit(gram[live], level, probe, start[at + 1] - start[at])
                here = data[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
                live, at = live[here], at[here]
            reached[live] = level
            level += 1
        # counts fall off, so that the mean of a magnitude lies below its middle
        found = np.where(reached > 0, 1.4 * 2.0**reached, 1.0)
        return np.where(reached >= 0, found, -1.0 if self.pairs_from else 0.0)


def _chances(word: np.ndarray, context: np.ndarray, pair: np.ndarray, rest: int) -> tuple[np.ndarray, ...]:
    """Per token whether its word is known, and its log10 probability by words alone and with pairs."""
    weight = np.where(context > 0, PAIR_WEIGHT, 0.0)
    alone = (word + 1) / rest
    both = weight * np.minimum(pair, context) / np.maximum(context, 1) + (1 - weight) * alone
    return (word > 0).astype(float), np.log10(alone), np.log10(both)


CHUNK = "doc_id array<long>, size long, ends binary, text binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some megabytes of texts per row, packed."""
    for batch in steps(batches, size=SCORE_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        yield pa.record_batch(
            [lists(batch.column("doc_id"), np.array([0, len(batch)]), pa.int64()), pa.array([len(data)], pa.int64()),
             pa.array([_packed(offsets[1:])]), pa.array([CODEC.compress(data, asbytes=True)])],
            ["doc_id", "size", "ends", "text"])
    release_memory()


def _texts(chunk: dict) -> pa.Array:
    ends = _unpacked(chunk["ends"], len(chunk["doc_id"]))
    return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.insert(ends, 0, 0)),
                                            CODEC.decompress(chunk["text"], chunk["size"]))


def _open(lookup: Lookup, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of a chunk's distinct words and pairs, their counts, and which of them the broadcast levels leave open."""
    n = np.concatenate([lookup.words(words), lookup.pairs(pairs)])
    return np.concatenate([words, pairs]), n, np.flatnonzero(n < 0)


def _asked(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each chunk must look up, packed by section."""
    lookup = shared.value
    for batch in batches:
        for chunk in batch.to_pylist():
            single, _, pair, _ = _grams(_texts(chunk))
            # asked for counts, NumPy sorts, which is much faster here than its hashing
            words, pairs = (np.unique(kind, return_counts=True)[0] for kind in (np.append(single, START), pair))
            gram, _, left = _open(lookup, words, pairs)
            order, sections, parts = _dealt(gram[left], lookup.bits)
            gram = gram[left[order]]
            yield pa.record_batch(
                [pa.array([chunk["chunk"]] * len(parts), pa.int64()), pa.array(sections, pa.int64()),
                 pa.array([p.stop - p.start for p in parts], pa.int64()),
                 pa.array([_packed(gram[p]) for p in parts], pa.binary())], ["chunk", "section", "size", "grams"])
    release_memory()


def _answered(bits: int, asked: pa.Table, model: pa.Table) -> pa.Table:
    """Counts of what each chunk asked of one section, in the order asked."""
    rows = asked.to_pylist()
    lookup, answers = Lookup(model if rows else model[:0], bits), []
    for row in rows:
        gram = _unpacked(row["grams"], row["size"])
        odd, n = gram & np.uint64(1) == 1, np.empty(len(gram))
        n[odd], n[~odd] = lookup.pairs(gram[odd]), lookup.words(gram[~odd])
        answers.append(_packed(n))
    return pa.table({"chunk": asked.column("chunk"), "section": asked.column("section"), "size": asked.column("size"),
                     "counts": pa.array(answers, pa.binary())})


def _summed(shared, rest: int, total: int, chunks: pa.Table, answers: pa.Table) -> pa.Table:
    """Figures of a chunk's documents, with the answers for what was left open."""
    chunk, lookup = chunks.to_pylist()[0], shared.value
    single, _, pair, first = _grams(_texts(chunk))
    words, word_at = np.unique(np.append(single, START), return_inverse=True)
    pairs, pair_at = np.unique(pair, return_inverse=True)
    gram, n, left = _open(lookup, words, pairs)
    order, _, _ = _dealt(gram[left], lookup.bits)
    rows = sorted(answers.to_pylist(), key=lambda row: row["section"])
    n[left[order]] = np.concatenate([np.zeros(0), *(_unpacked(r["counts"], r["size"]).view(float) for r in rows)])
    word = n[word_at]
    context = np.roll(word[:-1], 1)
    context[first[:-1]] = word[-1]
    tokens = np.diff(first)
    owner = np.repeat(np.arange(len(tokens)), tokens)
    known, base, score = (np.bincount(owner, x, len(tokens))
                          for x in _chances(word[:-1], context, n[len(words):][pair_at], rest))
    return pa.table({"doc_id": pa.array(chunk["doc_id"], pa.int64()), "n_tokens": tokens, "n_known": known.astype(np.int64),
                     "train_tokens": np.full(len(tokens), total), "base_score": base, "score": score})


def _lowest(sizes: dict[int, int], most: int) -> int:
    """The lowest level from which on all levels together take ``most`` bytes or less."""
    level, held = max(sizes, default=-1) + 1, 0
    while level > 0 and held + sizes.get(level - 1, 0) <= most:
        level -= 1
        held += sizes.get(level, 0)
    return level


def scored_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text under the words and word pairs of ``training``.

    Both need ``doc_id`` and ``text``.  Returns per row of ``docs``: ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``, ``base_score``
    (add-one word model, exact) and ``score`` (word pairs, whose counts the filter
    knows to a factor of two, interpolated with single words).  A NULL or empty
    text is its end alone.  Without training texts all scores rest on unseen
    words.  Words and pairs are told apart by 64-bit hashes.
    """
    model, bits = count_model(training)
    levels = model.groupBy("pairs", "level").agg(  # at most 128 rows
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.octet_length("data")).alias("size")).collect()
    words_from = _lowest({r.level: r.size for r in levels if not r.pairs}, WORDS_SENT)
    pairs_from = _lowest({r.level: r.size for r in levels if r.pairs}, LEVELS_SENT)
    sent = model.filter(F.col("level") >= F.when(F.col("pairs"), pairs_from).otherwise(words_from))
    lookup = Lookup(sent.toArrow(), bits, words_from, pairs_from)
    texts = training.count()  # starts are in the table beside words, but are no tokens
    total = sum(r.total for r in levels if not r.pairs) - texts
    rest = total + sum(r.n for r in levels if not r.pairs) - (texts > 0) + 1

    shared = docs.sparkSession.sparkContext.broadcast(lookup)
    chunks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_chunks, CHUNK)
                    .withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    asked = chunks.mapInArrow(partial(_asked, shared), "chunk long, section long, size long, grams binary")

    def answered(asked: pa.Table, model: pa.Table) -> pa.Table:
        return _answered(bits, asked, model)

    def summed(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        return _summed(shared, rest, total, chunks, answers)

    answers = asked.groupBy("section").cogroup(model.groupBy("section")).applyInArrow(
        answered, "chunk long, section long, size long, counts binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        summed, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them; the rest are held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return scored_documents(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
