"""Shards, periodic runs and spelling variants against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerlake.llm import periodic_runs, shards, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words):
    """Every run, by comparing the words with themselves at every distance."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end + lag - at >= max(6, 4 * lag):
                found.setdefault((at, end + lag - at), lag)  # the smallest period comes first
            at = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def collapsed(words, runs):
    gone = {i for start, length, lag in runs for i in range(start + lag, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_texts():
    """Made-up texts over few words, with repeated parts of all lengths."""
    draw, texts = random.Random(11), []
    for n in range(400):
        words = []
        while len(words) < draw.choice([3, 20, 60, 300]):
            part = [draw.choice("ab" if n % 2 else "abcdefgh") for _ in range(draw.randint(1, 30))]
            words += (part * draw.randint(1, 7))[:draw.randint(1, 200)]
        texts.append(" ".join(words))
    big = [f"w{i}" for i in range(9000)]
    return [*texts, " ".join(big * 4 + ["end"]), " ".join(big[:10] + big[:4000] * 5), "x" * 50_000, " ".join("z" * 30_000),
            "dé jà\x0bdé jà\ndé jà  dé jà dé", "a b c a b c a b c a b", "a a a a a", None, "", " \t"]


def test_periodic_runs_and_what_is_left(spark, docs, no_docs, rows):
    texts = list(enumerate(repetitive_texts())) + rows
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = periodic_runs.without_periodic_runs(table).collect()
    assert len(found) == len(texts)
    short = {t: (w := WORD.findall(t or ""), runs_of(w)) for _, t in texts if len(WORD.findall(t or "")) < 2000}
    for r in found:
        got = [tuple(run) for run in r.runs]
        if r.row.text in short:
            words, wanted = short[r.row.text]
            assert (r.n_words, got, r.text) == (len(words), wanted, collapsed(words, wanted))
        else:
            assert r.text == collapsed(WORD.findall(r.row.text), got)
    assert {tuple(map(tuple, r.runs)) for r in found if r.n_words > 20_000 and r.runs} >= {
        ((10, 20_000, 4000),), ((0, 30_000, 1),)}
    assert periodic_runs.without_periodic_runs(docs).count() == len(rows)
    assert periodic_runs.run_digests(no_docs).count() == 0


def test_strongest_run_has_the_greatest_exponent(spark):
    text = " ".join(["a b"] * 4 + ["x"] + ["c d e"] * 5 + ["y"] + ["f g"] * 5 + ["z"])
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, "a")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 9, 15, 3, 5000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)


def test_shards_hold_the_mixture(spark, docs, no_docs, rows, monkeypatch):
    monkeypatch.setattr(shards, "SLICE_ROWS", 300)  # many slices on a small table
    share = {"web": 3001, "books": 1500, "code": 777, "rare": 9, None: 200}
    texts = [(i, s, f"text {i % 50}") for s, n in share.items() for i in range(n)]
    table = spark.createDataFrame(texts, "doc_id long, source string, text string")
    found = shards.interleaved(table, 8).select("row.*", "shard", "slot").collect()
    assert Counter((r.doc_id, r.source, r.text) for r in found) == Counter(texts)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    mixture = Counter((r.shard, r.source) for r in found)
    assert all(abs(mixture[shard, source] - n / 8) <= 2 for shard in range(8) for source, n in share.items())
    again = shards.interleaved(table.repartition(5), 8).select("row.*", "shard", "slot").collect()
    assert Counter(again) == Counter(found)
    assert Counter(r.row for r in shards.interleaved(docs, 3).collect()) == Counter(docs.selectExpr("struct(*) row").collect()[i].row for i in range(len(rows)))
    assert shards.interleaved(no_docs, 3).count() == 0


LETTERS = re.compile("[a-zÀ-ÿ]+")


def one_apart(a, b):
    """Whether one letter inserted, deleted or replaced makes ``b`` of ``a``."""
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def test_words_are_counted(spark, docs, no_docs, rows):
    found = spelling.word_counts(docs, min_letters=3, min_count=1).collect()
    lower = [re.sub("[A-Z]", lambda c: c[0].lower(), t or "") for _, t in rows]
    assert {r.word: r.n for r in found} == Counter(w for t in lower for w in LETTERS.findall(t) if len(w) > 2)
    odd = spark.createDataFrame([("ÀÉÿa÷×B ΩabcdefghĀxyzabcd’Straßen",), (None,)], "text string")
    assert {r.word for r in spelling.word_counts(odd, min_count=1).collect()} == {"ÀÉÿa÷×b", "abcdefgh", "xyzabcd", "straßen"}
    assert spelling.document_spelling(no_docs).count() == 0


def test_forms_equal_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 40)  # crowded halves are split
    monkeypatch.setattr(spelling, "LOOKUP_WORDS", 30)
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(2, 11))) for _ in range(500)}
    for _ in range(200):  # many words with one ending or one beginning, and their misspellings
        stem = "".join(draw.choices("abcdé", k=4))
        words |= {stem + "ation", "inter" + stem, stem[1:] + "ation", "inter" + stem[:2] + "x" + stem[3:]}
    words |= {"x" * 40, "x" * 41, "x" * 42, "aa", "aaa"}
    n = {w: 10 ** draw.randint(0, 5) + draw.randint(0, 1) for w in sorted(words)}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling.spelling_forms(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert {tuple(r) for r in found} == {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in words}
    assert len(found) == len(words)
