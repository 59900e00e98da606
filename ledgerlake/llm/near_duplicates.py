"""Near-duplicate documents by SuperMinHash signatures.

Every distinct word shingle of a document ranks all signature slots in one
random permutation, so slots are filled level by level and a document stops as
soon as none is open.  Bands of slots propose pairs, full shingle sets confirm
them, and linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.groups import connected
from ledgerlake.llm.storage import corpus_table, stored
from ledgerlake.llm.words import find_words, lists, mix, steps

#: 50 bands of 6 slots miss a pair at similarity 0.8 once in four million.
BANDS, ROWS = 50, 6
#: Signature slots: the first prime with room for all bands.  Modulo a prime,
#: rank -> start + rank * step visits every slot once.
SLOTS = 307
#: Documents on either side of one block of direct comparisons.
BLOCK = 1000


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles, A-Z folded.

    A text with fewer words has its whole word sequence as its one shingle;
    one without words has none.
    """
    words = find_words(column)
    hashes = words.hashes(fold_case=True)
    joined = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        joined[:len(hashes) - i] = joined[:len(hashes) - i] * np.uint64(0xD6E8FEB86659FD93) + hashes[i:]
    joined = mix(joined)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(joined[a:b - width + 1]))
        else:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole] if b > a else [], np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row of ``SLOTS`` values per set.

    An element gives each slot its rank in the element's own permutation plus a
    random fraction, and a slot keeps the smallest value.  A value of rank j
    beats all later ranks, so only open slots are tried at each level and full
    signatures drop out early.
    """
    out = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    if not sets:
        return out
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets)
    slot = (mix(element ^ np.uint64(0x1F83D9ABFB41BD6B)) % np.uint64(SLOTS)).astype(np.int64)
    step = (mix(element ^ np.uint64(0x5BE0CD19137E2179)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    flat = out.reshape(-1)
    for rank in range(SLOTS):
        at = owner * SLOTS + slot
        free = np.flatnonzero(flat[at] == np.iinfo(np.uint64).max)
        fraction = mix(element[free] + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        np.minimum.at(flat, at[free], (fraction >> np.uint64(9)) | np.uint64(rank << 55))
        live = (out == np.iinfo(np.uint64).max).any(axis=1)[owner]
        if not live.all():
            owner, element, slot, step = owner[live], element[live], slot[live], step[live]
        if not len(owner):
            break
        slot = (slot + step) % SLOTS
    return out


def _sketch(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        sets = shingle_sets(batch.column("text"), width)
        sizes = np.array([len(s) for s in sets], np.int64)
        rows = signatures(sets)[:, :BANDS * ROWS].reshape(len(sets), BANDS, ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
        for i in range(ROWS):
            bands = mix(bands * np.uint64(0xD6E8FEB86659FD93) + rows[:, :, i])
        marks = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64)
                 for salt in (1, 2)]
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes), *(pa.array(m.view(np.int64)) for m in marks),
             lists(np.ascontiguousarray(bands).view(np.int64).reshape(-1),
                   np.arange(len(sets) + 1) * BANDS, pa.int64())],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        sets = shingle_sets(batch.column("text"), width)
        yield pa.record_batch(
            [batch.column("doc_id"),
             lists(np.concatenate(sets).view(np.int64), np.cumsum([0, *map(len, sets)]), pa.int64())],
            ["id", "shingles"])


def _first_links(percent: int, group: pa.Table) -> pa.Table:
    """For each asking document of a block, one similar document in every other group."""
    asks = group.column("asks").to_numpy(zero_copy_only=False)
    ids, groups = group.column("id").to_numpy(), group.column("group_id").to_numpy()
    sets = [np.asarray(s.values) for s in group.column("shingles")]
    there = np.flatnonzero(~asks)
    found = []
    if len(there):
        sizes = np.array([len(sets[i]) for i in there])
        flat = np.concatenate([sets[i] for i in there])
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], np.repeat(np.arange(len(there)), sizes)[order]
        for i in np.flatnonzero(asks):
            low, high = (np.searchsorted(flat, sets[i], side) for side in ("left", "right"))
            n = high - low
            hits = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            common = np.bincount(hits, minlength=len(there))
            similar = 100 * common >= percent * (sizes + len(sets[i]) - common)
            near = there[similar & (groups[there] != groups[i])]
            found += [(ids[i], ids[near[k]]) for k in np.unique(groups[near], return_index=True)[1]]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                     "b": pa.array([b for _, b in found], pa.int64())})


def _compare(asked: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different groups, compared in bounded blocks.

    Every ``asked`` document is compared with all ``members`` that have its
    ``place``; both hold ``place``, ``id`` and ``group_id``.  The two sides of a
    place are cut into blocks of about ``BLOCK`` documents.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    targets = members.join(asked.select("place").distinct(), "place", "left_semi")
    cuts = blocks(asked, "asked_blocks").join(blocks(targets, "member_blocks"), "place")

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        own, other = ("asked_blocks", "member_blocks")[::1 if asks else -1]
        spread = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other")
        placed = df.join(cuts, "place").select(
            "place", "id", "group_id", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias("own"), spread)
        return placed.join(sets, "id").select(
            "place", F.col("own" if asks else "other").alias("x"), F.col("other" if asks else "own").alias("y"),
            F.lit(asks).alias("asks"), "id", "group_id", "shingles")

    def compared(block: pa.Table) -> pa.Table:
        return _first_links(percent, block)

    return (dealt(asked, True).union(dealt(targets, False)).groupBy("place", "x", "y")
            .applyInArrow(compared, "a long, b long"))


def _labelled(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket rows with each document's current group, where a bucket holds several."""
    groups = connected(links)
    rows = (crowded.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("group_id", F.coalesce("group_id", "id")).select("band", "id", "group_id"))
    return stored(rows, "labelled")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text`` only.  Returns ``doc_id``, ``n_shingles``,
    ``set_a``, ``set_b`` (a fingerprint of the shingle set), ``component_id``
    (smallest id reachable over links) and ``kept`` (the document that stands
    for its group).

    * Equal sets are one class; only its smallest id is compared further.
    * In each bucket of a band, documents are compared with the smallest id.
      Where a bucket then still holds several groups, documents outside the
      largest one are compared with all its members and with each other, so no
      link between groups is missed.
    * NULL and word-less texts have no shingles and no links.  Rows that share
      an id count as one document.  A row without an id joins the group of an
      equal text; without one it has no ``component_id`` and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = stored(texts.mapInArrow(partial(_sketch, width), "doc_id long, n_shingles long, "
                                     "set_a long, set_b long, bands array<long>"), "sketches")
    classes = stored(marked.filter("n_shingles > 0").groupBy("set_a", "set_b")
                     .agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")), "classes")
    buckets = classes.filter("id is not null").select("id", F.explode("bands").alias("band"))
    pivots = (buckets.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
              .filter("pivot < last").select("band", "pivot"))
    crowded = stored(buckets.join(pivots, "band"), "crowded")
    sets = stored(texts.join(crowded.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi")
                  .mapInArrow(partial(_sets, width), "id long, shingles array<long>"), "sets")

    common = F.size(F.array_intersect("shingles", "others"))
    links = stored(
        crowded.filter("id <> pivot").select("id", "pivot").distinct()
        .join(sets, "id")
        .join(sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("others")), "pivot")
        .filter(100 * common >= percent * (F.size("shingles") + F.size("others") - common))
        .select(F.col("id").alias("a"), F.col("pivot").alias("b")), "pivot_links")

    # documents outside a bucket's largest group, against that whole group
    rows = _labelled(crowded, links)
    members = rows.select(F.col("group_id").alias("place"), "id", "group_id").distinct()
    sizes = members.groupBy("group_id").agg(F.count("*").alias("size"))
    largest = (rows.select("band", "group_id").distinct().join(sizes, "group_id").groupBy("band")
               .agg(F.max(F.struct("size", "group_id")).alias("top"), F.count("*").alias("n"))
               .filter("n > 1").select("band", F.col("top.group_id").alias("place")))
    outside = stored(rows.join(largest, "band").filter("group_id <> place"), "outside")
    asked = outside.select("place", "id", "group_id").distinct()
    links = stored(links.union(_compare(asked, members, sets, percent)), "group_links")

    # and against each other, bucket by bucket
    rest = stored(_labelled(outside.select("band", "id"), links)
                  .select(F.col("band").alias("place"), "id", "group_id"), "rest")
    mixed = rest.groupBy("place").agg(F.min("group_id").alias("a"), F.max("group_id").alias("b")).filter("a < b")
    rest = rest.join(mixed.select("place"), "place", "left_semi")
    groups = connected(links.union(_compare(rest, rest, sets, percent)))

    named = (classes.select("set_a", "set_b", "id")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("set_a", "set_b", F.coalesce("group_id", "id").alias("found")))
    component = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id"))
    return (marked.drop("bands").join(named, ["set_a", "set_b"], "left")
            .withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
                    .alias("kept"), "set_a", "set_b"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles at similarity 0.8."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"), width=2).drop("set_a", "set_b")
