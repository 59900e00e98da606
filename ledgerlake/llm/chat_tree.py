"""Chat transcripts as prefix trees of tokens: turns that conversations share are kept once.

Conversations are put in the order of their turns, so that each shares its opening with
the one before it, and only what it adds is written.  That puts every tree depth-first into
one long row of tokens.  Each addition has the position that its first token has in the
conversation, the stretches of earlier tokens that it may attend to, and a loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.tokens import ENCODE_BYTES, encoder
from ledgerlake.llm.words import lists
from ledgerlake.session import new_run_dir

#: Text bytes that are put together from turns at a time, on average.
BUCKET_BYTES = 8 << 20
PACKING = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
#: ``part`` and ``place`` give the order of the additions, ``start`` is their place in the
#: part's row of tokens; ``trained`` counts from the conversation's first token.
TREE = ("part int, place int, conv_id long, start long, position int, attends array<struct<start:long,end:long>>, "
        "trained array<struct<start:int,end:int>>, ids array<int>")
SPAN, LONG_SPAN = (pa.struct([("start", k), ("end", k)]) for k in (pa.int32(), pa.int64()))
KINDS = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(LONG_SPAN), pa.list_(SPAN), pa.list_(pa.int32())]
NAMES = ["part", "place", "conv_id", "start", "position", "attends", "trained", "ids"]
STORED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6"}

#: Marks around a prompt turn (role, line feed, text) and around a trained answer.
PROMPT, ANSWER = ("[INST]", "[/INST]"), ("<s>", "</s>")
ANSWERS = "assistant"
#: A mark inside a text gets a backslash after its bracket; one that has some gets one more.
MARK = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|<s>(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> str:
    if role == ANSWERS:
        return ANSWER[0] + escape(text) + ANSWER[1]
    head = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{PROMPT[0]}{escape(head)}\n{escape(text)}{PROMPT[1]}"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted conversation."""
    turns = []
    for found in TURN.finditer(formatted):
        head, text, answer = found.groups()
        if answer is None:
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
            turns.append((role, unescape(text)))
        else:
            turns.append((ANSWERS, unescape(answer)))
    return turns


def segments(role: str, text: str) -> list[str]:
    """A formatted turn in parts that are encoded by themselves: an answer's text is one, so
    that the loss mask begins and ends with it."""
    if role == ANSWERS:
        return [ANSWER[0], escape(text), ANSWER[1]]
    return [format_turn(role, text)]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns on their way to their conversation's bucket, many in one compressed row."""
    def sent(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).sort_by("bucket").combine_chunks()
        bucket = table.column("bucket").to_numpy()
        at = np.flatnonzero(np.diff(bucket, prepend=-1))
        packed = []
        for a, b in zip(at, np.append(at[1:], len(bucket)), strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=PACKING) as writer:
                # a copy: slices would be written with the offsets of the whole
                writer.write_table(table.take(pa.array(np.arange(a, b))))
            packed.append(sink.getvalue().to_pybytes())
        return pa.record_batch([pa.array(bucket[at]), pa.array(packed, pa.binary())], ["bucket", "packed"])

    parts, held = [], 0
    for batch in batches:
        parts.append(batch)
        held += batch.nbytes
        if held > 2 * BUCKET_BYTES:
            yield sent(parts)
            parts, held = [], 0
    if parts:
        yield sent(parts)


def _conversations(definition: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole conversations as tokens.  Those that share no opening are final: trees of one.
    The others get their turns' hashes (``path``) and ends, by which they are merged."""
    ids_of, part, place, start = encoder(definition, plain=True).ids_of, TaskContext.get().partitionId(), 0, 0

    def rows(chats: list[tuple]) -> pa.RecordBatch:
        nonlocal place, start
        texts = [text for _, _, turns in chats for _, role, said in turns for text in segments(role, said)]
        ids, first = ids_of(pa.array(texts, pa.string()))
        out, at = [], 0
        for conv, shared, turns in chats:
            begin, ends, trained = first[at], [], []
            for _, role, _ in turns:
                if role == ANSWERS:
                    trained.append({"start": first[at + 1] - begin, "end": first[at + 2] - begin})
                at += 3 if role == ANSWERS else 1
                ends.append(first[at] - begin)
            path = np.array([h for h, _, _ in turns], ">i8").tobytes() if shared else None
            out.append((part, place, conv, start, 0, [], trained, ids[begin:first[at]].view(np.int32),
                        shared, path, ends if shared else None))
            place, start = place + 1, start + int(first[at] - begin)
        kinds = [*KINDS, pa.bool_(), pa.binary(), pa.list_(pa.int32())]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                               [*NAMES, "shared", "path", "ends"])

    blobs = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, group in groupby(blobs, lambda row: row[0]):
        table = pa.concat_tables(pa.ipc.open_stream(packed).read_all() for _, packed in group)
        order = pc.sort_indices(table, [(c, "ascending") for c in ("conv_id", "turn", "hash")], null_placement="at_start")
        chats, held = [], 0
        columns = (table.column(c).take(order).to_pylist() for c in ("conv_id", "hash", "role", "text"))
        for conv, turns in groupby(zip(*columns, strict=True), lambda row: row[0]):
            turns = [row[1:] for row in turns]
            said = [turn for turn in turns if turn[0] is not None]
            chats.append((conv, len(said) < len(turns), said))
            held += sum(len(text) for _, _, text in said)
            if held > ENCODE_BYTES:
                yield rows(chats)
                chats, held = [], 0
        if chats:
            yield rows(chats)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations in the order of their turns without what the one before has too.

    ``seen`` holds the stretches of the row of tokens that make up the last conversation.
    """
    part, place, start = -1 - TaskContext.get().partitionId(), 0, 0
    path, ids, seen = b"", np.zeros(0, np.int32), []
    for batch in batches:
        out = []
        for i, row in enumerate(batch.select(["conv_id", "path", "ends", "trained"]).to_pylist()):
            own = batch.column("ids")[i].values.to_numpy()
            a, b = (np.frombuffer(p, ">i8") for p in (path, row["path"]))
            alike = a[:len(b)] == b[:len(a)]
            depth = len(alike) if alike.all() else int(alike.argmin())
            position = row["ends"][depth - 1] if depth else 0
            if not np.array_equal(ids[:position], own[:position]):  # equal hashes of different turns
                position = 0
            attends, left = [], position
            for begin, end in seen:
                if left:
                    attends.append((begin, min(end, begin + left)))
                    left -= attends[-1][1] - begin
            out.append((part, place, row["conv_id"], start, position, [{"start": x, "end": y} for x, y in attends],
                        [span for span in row["trained"] if span["start"] >= position], own[position:]))
            added, seen = len(own) - position, attends
            if added:
                if seen and seen[-1][1] == start:  # goes on where the last stretch ends
                    seen[-1] = (seen[-1][0], start + added)
                else:
                    seen.append((start, start + added))
            path, ids, place, start = row["path"], own, place + 1, start + added
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), KINDS, strict=True)], NAMES)


def chat_trees(conversations: DataFrame, definition: str) -> DataFrame:
    """Merge conversations that share opening turns, as tokens; a row per conversation.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``, and a tokenizer that loses nothing.
    Returns what each conversation adds to those before it: ``part``, ``place``, ``start``,
    ``position`` (of its first token in the conversation; the next ones follow),
    ``attends`` (the earlier tokens it builds on; touching stretches are one), ``trained``
    (the loss mask: the text of each answer) and ``ids``.  Shared turns are written once, and once more where a
    task's share of the order ends.  The tables grow in proportion to the text, also for conversations of
    thousands of turns; a copy of a conversation adds no tokens.

    A NULL role or text is empty; rows of one turn come in a fixed order, repeated rows are
    turns of their own, and rows without a ``conv_id`` form one conversation.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *said)
    turns = turns.withColumn("hash", F.xxhash64("role", "text"))
    # few conversations share an opening; only those travel once more, to be sorted
    openings = turns.groupBy("conv_id").agg(F.min(F.struct("turn", "hash"))["hash"].alias("opening"))
    common = openings.groupBy("opening").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marks = openings.join(common, "opening").select("conv_id", *[F.lit(None).cast(kind).alias(name) for name, kind in turns.dtypes[1:]])
    size = turns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(size // BUCKET_BYTES, tasks)
    path = f"{new_run_dir(conversations.sparkSession, 'corpus')}/conversations"
    (turns.unionByName(marks).withColumn("bucket", F.pmod(F.xxhash64("conv_id"), F.lit(buckets)).cast("int"))
     .mapInArrow(_packed, "bucket int, packed binary").repartition(tasks, "bucket").sortWithinPartitions("bucket")
     .mapInArrow(partial(_conversations, definition), f"{TREE}, shared boolean, path binary, ends array<int>")
     .write.partitionBy("shared").options(**STORED).parquet(path))
    found = conversations.sparkSession.read.schema(f"{TREE}, path binary, ends array<int>, shared boolean").parquet(path)
    merged = stored(found.filter("shared").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                    .mapInArrow(_merged, TREE), "trees")
    return found.filter("not shared").select(*NAMES).unionByName(merged)


def _read(definition: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decode = encoder(definition, plain=True).tokenizer.decode
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    ids, trained, last = np.zeros(0, np.int32), [], None
    for batch in batches:
        out = []
        for i, row in enumerate(batch.select(["conv_id", "position", "trained"]).to_pylist()):
            added = batch.column("ids")[i].values.to_numpy()
            if last is None or len(added) or row["position"] < len(ids):
                ids = np.concatenate([ids[:row["position"]], added])
                trained = [s for s in trained if s["end"] <= row["position"]] + row["trained"]
                text = decode(ids.tolist(), skip_special_tokens=False)
                answers = [unescape(decode(ids[s["start"]:s["end"]].tolist(), skip_special_tokens=False)) for s in trained]
                last = len(text), [{"role": r, "text": t} for r, t in parse_turns(text)], answers
            out.append((row["conv_id"], *last))
        yield pa.record_batch([pa.array(c, k) for c, k in zip(
            zip(*out, strict=True), (pa.int64(), pa.int64(), kind, pa.list_(pa.string())), strict=True)],
            ["conv_id", "formatted_chars", "turns", "trained"])


def read_conversations(trees: DataFrame, definition: str) -> DataFrame:
    """Every conversation as a model sees it, from the tokens in ``chat_trees``.

    Returns ``conv_id``, ``formatted_chars``, ``turns`` (role and plain text) and
    ``trained``, the texts under the loss mask.  Conversations that build on others are
    read in their order, each from the one before it.
    """
    read = partial(_read, definition)
    kind = "conv_id long, formatted_chars long, turns array<struct<role:string,text:string>>, trained array<string>"
    merged = trees.filter("part < 0").repartition("part").sortWithinPartitions("part", "place")
    return trees.filter("part >= 0").mapInArrow(read, kind).unionByName(merged.mapInArrow(read, kind))


def conversation_digests(conversations: DataFrame, definition: str) -> DataFrame:
    """Format conversations, read them back, and give digests of turns and trained text."""
    read = read_conversations(chat_trees(conversations, definition), definition)
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("trained", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       "formatted_chars")
