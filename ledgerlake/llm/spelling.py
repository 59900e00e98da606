"""Words that differ by one letter, and the usual form of each.

Of two such words, one half is the same in both.  An index of word endings matches a word's
second half exactly and then reads on through the first, allowing one error; the same
index over reversed words does it the other way round.  Words travel to the task that
holds the index of their half, so no task sees the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import split_words, steps, text_bytes

MIN_LETTERS = 7
MIN_COUNT = 2
#: A word counts as a variant of one that is at least this many times as frequent.
TIMES_RARER = 10
#: Index entries that one task holds, on average; a half with more of them is split.
TASK_WORDS = 200_000
#: Words looked up together.
LOOKUP_WORDS = 20_000

# a-z as they are, A-Z in lower case, all other ASCII as blanks; longer characters are judged by their bytes
_LETTER = np.full(256, 32, np.uint8)
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[0xC3] = 0xC3  # starts the characters from U+00C0 to U+00FF


def _counted(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        data, offsets = text_bytes(batch.column("text"))
        plain = _LETTER[data]
        second = np.flatnonzero(data[:-1] == 0xC3) + 1
        plain[second] = data[second]
        words = split_words(plain, offsets)
        letters = np.concatenate([[0], np.cumsum((plain & 0xC0) != 0x80)])
        long = letters[words.ends] - letters[words.starts] >= least
        starts, ends = words.starts[long], words.ends[long]
        inside = np.zeros(len(plain) + 1, np.int8)
        inside[starts] = 1
        inside[ends] -= 1
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        found = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(bounds), pa.py_buffer(plain[np.cumsum(inside[:-1], dtype=np.int8) > 0])])
        counts = found.value_counts()
        yield pa.record_batch([counts.field(0).cast(pa.string()), counts.field(1)], ["word", "n"])


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each word occurs: runs of a-z, A-Z (read as a-z) and U+00C0 to U+00FF with at
    least ``min_letters`` of them, found ``min_count`` times or more.  NULL texts have none."""
    counts = docs.select("text").mapInArrow(lambda batches: _counted(min_letters, batches), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class Endings:
    """Intervals of the sorted endings of many words, which grow to the left letter by letter.

    The words stand in one row of codes, each followed by a 0.  ``table`` holds, for each
    ending, the code before it and the ending's rank, sorted: the rank of a code put before
    an interval's bounds is their place in it.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray, symbols: int) -> None:
        n = len(codes)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n) + 1  # letters up to the word's end
        width = 63 // max(symbols.bit_length(), 1)
        key, held = np.zeros(n, np.int64), np.arange(n)
        for i in range(width):
            key *= symbols + 1
            inside = left > i
            key[inside] += codes[held[inside] + i]
        rank = np.unique(key, return_inverse=True)[1]
        while width < left.max(initial=0):
            more = np.zeros(n, np.int64)
            more[left > width] = rank[held[left > width] + width] + 1
            rank = np.unique(rank * (n + 1) + more, return_inverse=True)[1]
            width *= 2
        self.order = np.argsort(rank, kind="stable")
        self.before, self.size, self.symbols = codes[self.order - 1], n, symbols
        self.table = np.sort(self.before * n + np.arange(n))
        self.words = len(ends)

    def put_before(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.table, code * self.size + low), np.searchsorted(self.table, code * self.size + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with every code that stands before one of its endings."""
        wide = high - low > self.symbols
        every = np.flatnonzero(wide)
        narrow, size = np.flatnonzero(~wide), (high - low)[~wide]
        of = np.repeat(narrow, size)
        row = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + low[of]
        pairs = np.unique(of * (self.symbols + 1) + self.before[row])
        some, code = np.divmod(pairs, self.symbols + 1)
        letter = code > 0
        return (np.concatenate([some[letter], np.repeat(every, self.symbols)]),
                np.concatenate([code[letter], np.tile(np.arange(1, self.symbols + 1), len(every))]))

    def whole(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with the start of every word that is one of its endings."""
        first, last = self.put_before(np.zeros(len(low), np.int64), low, high)
        of = np.repeat(np.arange(len(low)), last - first)
        row = np.arange(len(of)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[of]
        return of, self.order[self.table[row]]


def one_error(index: Endings, codes: np.ndarray, ends: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word looked up and the start of an indexed word that becomes it by one
    letter more, less or other, with the last ``exact`` letters alike.

    The words to look up end before ``ends`` in ``codes`` and are read from their last letter
    on.  Rows are (word, interval's low, high, last code): ``clean`` ones have matched all
    letters so far, ``used`` ones have had their error and go on exactly.
    """
    sizes = np.diff(ends, prepend=-1) - 1

    def grown(rows: np.ndarray, code: np.ndarray) -> np.ndarray:
        low, high = index.put_before(code, rows[1], rows[2])
        return np.stack([rows[0], low, high, code])[:, low < high]

    blank = np.zeros(len(ends), np.int64)
    clean, used = np.stack([np.arange(len(ends)), blank, blank + index.words, blank]), np.zeros((4, 0), np.int64)
    found = []
    for at in range(int(sizes.max(initial=0)) + 1):
        may_err = clean[:, exact[clean[0]] <= at]
        of, code = index.choices(may_err[1], may_err[2])
        other = grown(may_err[:, of], code)
        used = np.concatenate([used, other], 1)  # the indexed word has a letter more
        over = used[:, sizes[used[0]] == at]
        of, start = index.whole(over[1], over[2])
        found.append(np.stack([over[0, of], start]))
        clean, used, may_err, other = (rows[:, sizes[rows[0]] > at] for rows in (clean, used, may_err, other))
        letter = codes[ends - 1 - at]  # read only for words that go on
        used = np.concatenate([grown(used, letter[used[0]]), may_err, other[:, other[3] != letter[other[0]]]], 1)
        clean = grown(clean, letter[clean[0]])
    pairs = np.unique(np.concatenate(found, 1), axis=1)
    return pairs[0], pairs[1]


def _coded(words: list[str]) -> np.ndarray:
    return np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words one error away from each word looked up, among the entries in this task."""
    gathered = list(batches)
    if not gathered:
        return
    table = pa.Table.from_batches(gathered)
    entry = table.column("n").is_valid()
    entries, asked = table.filter(entry), table.filter(pc.invert(entry)).group_by(["text", "share"]).aggregate([])
    held = entries.column("text").combine_chunks().dictionary_encode()
    words, of = held.dictionary.to_pylist(), held.indices.to_numpy()
    count = np.zeros(len(words), np.int64)
    count[of] = entries.column("n").to_numpy()
    # an entry answers only words sent here for the same half, so none is found twice
    routes = of.astype(np.int64) << 32 | entries.column("share").to_numpy()
    queries, share = asked.column("text").to_pylist(), asked.column("share").to_numpy()
    if not words or not queries:
        return
    letters, codes = np.unique(_coded([*words, *queries]), return_inverse=True)
    ends = np.flatnonzero(codes == 0)
    index = Endings(codes[:ends[len(words) - 1] + 1], ends[:len(words)], len(letters) - 1)
    for at in range(0, len(queries), LOOKUP_WORDS):
        to = min(at + LOOKUP_WORDS, len(queries))
        first = ends[len(words) + at - 1] + 1
        word, start = one_error(index, codes[first:], ends[len(words) + at:len(words) + to] - first, share[at:to])
        near = np.searchsorted(ends, start)
        sent = np.isin(near << 32 | share[at:to][word], routes)
        word, near = word[sent], near[sent]
        yield pa.record_batch([pa.array([queries[at + i] for i in word], pa.string()),
                               pa.array([words[i] for i in near], pa.string()), pa.array(count[near])], ["text", "near", "near_n"])


def _one_way(vocabulary: DataFrame, backwards: bool) -> DataFrame:
    """Near words with an equal second half (first half, if ``backwards``)."""
    size = F.length("word")

    def share(letters: Column) -> Column:
        return F.floor((letters + (0 if backwards else 1)) / 2).cast("int")

    text = F.reverse("word") if backwards else F.col("word")
    words = vocabulary.select(text.alias("text"), "n", share(size).alias("share"),
                              F.array_distinct(F.array(*[share(size + i) for i in (-1, 0, 1)])).alias("shares"))
    key = F.expr("right(text, share)").alias("half")
    entries = words.select("text", "n", F.explode("shares").alias("share")).filter("share > 0").select("*", key)
    asked = words.select("text", F.lit(None).cast("long").alias("n"), "share", key)
    # a half that too many words share is dealt over several tasks, and looked up in each
    crowded = entries.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / TASK_WORDS).cast("int").alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = entries.join(crowded, "half", "left").withColumn("part", F.pmod(F.xxhash64("text"), parts).cast("int"))
    spread = asked.join(crowded, "half", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    tasks = 3 * vocabulary.count() // TASK_WORDS + 1
    near = dealt.unionByName(spread).repartition(tasks, "half", "part").select("text", "n", "share").mapInArrow(
        _matched, "text string, near string, near_n long")
    if not backwards:
        return near.withColumnRenamed("text", "word")
    found = near.select(F.reverse("text").alias("word"), F.reverse("near").alias("near"), "near_n")
    return found.filter("not endswith(near, right(word, cast(floor((length(word) + 1) / 2) as int)))")  # found forwards


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each pair of words one letter apart, both ways round: ``word``, ``near``, ``near_n``.
    ``vocabulary`` has distinct words of two letters or more, and how often each occurs, ``n``."""
    return _one_way(vocabulary, False).unionByName(_one_way(vocabulary, True))


def spelling_forms(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` with each word's usual form.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.  ``form`` is
    the most frequent of them (of equal ones the first in the alphabet), if it occurs at
    least ten times as often; ``form_n`` is its count.  ``root`` follows forms to the last,
    and is the word itself where it has none.  An empty vocabulary gives no rows.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.rarity") >= TIMES_RARER * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.rarity")).alias("form_n")), "forms")
    links = words.filter("form is not null").select("word", F.col("form").alias("root"))
    # every form is ten times as frequent as the last, so digits bound the way; each pass doubles the steps taken
    steps_taken, digits = 1, len(str(words.agg(F.max("n")).first()[0] or 0))
    while steps_taken < digits:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        steps_taken *= 2
    return words.join(links, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_spelling(docs: DataFrame) -> DataFrame:
    """The usual forms of all words in ``docs``."""
    return spelling_forms(stored(word_counts(docs), "vocabulary"))
