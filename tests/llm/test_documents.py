"""Operations on documents against plain Python versions of what they compute."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import (
    benchmark_leaks,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_counts,
    token_files,
    tokens,
)
from ledgerlake.llm.storage import recorded
from ledgerlake.llm.tokens import tokenizer_text
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(found):
    return Counter(map(tuple, found))


def test_near_duplicate_groups(docs, no_docs, rows):
    found = near_duplicates.near_duplicates(docs, width=2).select("doc_id", "component_id", "kept").collect()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert len(found) == len(rows)
    assert groups == {5: 3, 3: 3, 9: 3, 4: 4, 8: 4, 10: 10, 11: 11, 12: 12, 13: 13, 14: 13,
                      15: 15, 16: 16, 17: 17}
    assert {r.component_id for r in found if r.doc_id is None} == {3, None}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1).integers(1, 2**63, 1500, dtype=np.uint64)
    a, b = near_duplicates.signatures([np.sort(draw[:1000]), np.sort(draw[500:])])
    assert abs((a == b).mean() - 1 / 3) < 0.1


@pytest.mark.parametrize("width", [13, 50])
def test_words_of_earlier_documents_are_removed(docs, no_docs, rows, width):
    first, words = {}, [(10**9 if i is None else i, WORD.findall(t or "")) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - width + 1):
            first[tuple(w[k:k + width])] = min(i, first.get(tuple(w[k:k + width]), i))
    expected = []
    for (i, w), (doc_id, _) in zip(words, rows, strict=True):
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < i:
                gone |= set(range(k, k + width))
        expected.append((doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = repeated_passages.without_repeated_passages(docs, width).select("row.doc_id", "n_words", "n_removed", "text").collect()
    assert counted((*r[:3], " ".join(WORD.findall(r.text or ""))) for r in found) == counted(expected)
    assert repeated_passages.without_repeated_passages(no_docs).count() == 0


def test_quality_figures(docs, no_docs, rows):
    expected = []
    for doc_id, text in rows:
        w = WORD.findall(text or "")
        n, inside = Counter(zip(w, w[1:], w[2:], strict=False)), set()
        for k in range(len(w) - 2):
            if n[tuple(w[k:k + 3])] > 1:
                inside |= {k, k + 1, k + 2}
        failed = len(w) < 50 or 2 * len(inside) > len(w)
        expected.append((doc_id, len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(inside), failed))
    found = quality.judged_documents(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_repeat_words", "base_failed").collect()
    assert counted(found) == counted(expected)
    assert quality.judged_documents(no_docs).count() == 0


def test_a_domain_of_failures_goes_as_a_whole(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "bad" if i < 100 else "good", long if i in (0, *range(100, 200)) else "short") for i in range(200)]
    found = quality.judged_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r.doc_id for r in found.filter("kept").select("row.doc_id").collect()} == set(range(100, 200))


@pytest.mark.parametrize("kind", ["files", "packed", "counts"])
def test_tokens_equal_the_library(spark, docs, no_docs, rows, scratch_dir, tokenizer_dir, kind):
    name = "byte_bpe_50k.json" if kind == "packed" else "word_bpe_49k.json"
    definition, library = tokenizer_text(name, tokenizer_dir), Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    ids = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    if kind == "files":
        token_files.write_token_files(docs, f"{scratch_dir}/ids", definition)
        found = token_files.read_token_files(spark, f"{scratch_dir}/ids").orderBy("start").collect()
        assert counted((r.doc_id, tuple(r.ids)) for r in found) == counted((i, (*x, 2)) for i, x in ids)
        assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
        assert [r.doc_id or 0 for r in found] == sorted(i or 0 for i, _ in rows)
        token_files.write_token_files(no_docs, f"{scratch_dir}/none", definition)
        assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    elif kind == "counts":
        found = token_counts.token_counts(docs, definition).collect()
        assert counted(found) == counted((i, len((t or "").encode()), len(x), len(x) > 2048)
                                         for (i, t), (_, x) in zip(rows, ids, strict=True))
        assert token_counts.token_counts(no_docs, definition).count() == 0
    else:
        found = packing.packed_sequences(docs, definition).collect()
        sequences = defaultdict(list)
        for r in found:
            sequences[r.sequence_id].append((r.offset, r.length))
        for pieces in sequences.values():
            ends = np.cumsum([0, *(n for _, n in sorted(pieces))]).tolist()
            assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= packing.LENGTH
        assert Counter(x for r in found for x in r.ids) == Counter(x for _, all_ids in ids for x in (*all_ids, 1))
        assert packing.packed_sequences(no_docs, definition).count() == 0


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(5).integers(1, 500, 600).tolist()
    windows = packing.fitted(sizes, 2048)
    totals = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(600))
    assert max(totals) <= 2048 and max(totals) - min(totals) < 100


def test_copied_and_rephrased_items_are_found(spark, docs, no_docs):
    item = "which of the seven northern rivers carries the most water in a dry summer answer the long grey river"
    other = "name the first bridge that was built across the narrow eastern strait answer the old iron bridge"
    changed = item.replace("most", "largest").replace("seven", "many").replace("dry", "hot")
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, " ")], "item_id long, text string")
    filler = " ".join(f"filler{i}" for i in range(80))
    texts = [(1, f"{filler} {item.upper()} {filler}"), (2, f"{filler} {changed}"), (3, filler), (4, None)]
    found = benchmark_leaks.with_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {r[0]: r[1] for r in found.selectExpr("row.doc_id", "leaks.item_id").collect()} == {1: [1], 2: [1], 3: [], 4: []}
    assert benchmark_leaks.with_leaks(docs, benchmark).filter("size(leaks) > 0").count() == 0
    assert benchmark_leaks.with_leaks(no_docs, benchmark).count() == 0


def test_copies_of_short_items_are_found(spark):
    draw = np.random.default_rng(5)
    items, before, after = ([" ".join(f"w{i}" for i in draw.integers(0, 80, n)) for _ in range(60)] for n in (7, 40, 40))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [(i, " ".join(parts)) for i, parts in enumerate(zip(before, items, after, strict=True))]
    found = benchmark_leaks.with_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert all(r[0] in r[1] for r in found.selectExpr("row.doc_id", "leaks.item_id").collect())


def test_model_beats_single_words_on_held_out_text(spark, docs, no_docs):
    draw = np.random.default_rng(3)
    step = {i: draw.integers(0, 200, 3) for i in range(200)}

    def walk():
        at, out = 0, []
        for _ in range(150):
            at = int(draw.choice(step[at]))
            out.append(f"w{at}")
        return " ".join(out)

    texts = spark.createDataFrame([(i, walk()) for i in range(400)], "doc_id long, text string")
    found = language_model.scored_documents(texts.filter("doc_id >= 350"), texts.filter("doc_id < 350")).collect()
    assert sum(r.score for r in found) > 0.7 * sum(r.base_score for r in found)
    assert all(r.n_tokens == 151 and r.train_tokens == 350 * 151 for r in found)
    assert language_model.scored_documents(docs, no_docs).filter("score <= 0").count() == docs.count()


@pytest.mark.parametrize("sent", [1 << 25, 3000, 0])
def test_model_follows_exact_counts_whatever_is_broadcast(spark, rows, docs, monkeypatch, sent):
    monkeypatch.setattr(language_model, "WORDS_SENT", sent)
    monkeypatch.setattr(language_model, "LEVELS_SENT", sent)
    training = [WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) for _, t in rows]
    single = Counter(w for words in training for w in [*words, None])
    pairs = Counter(pair for words in training for pair in zip(["", *words], [*words, None], strict=True))
    context = Counter(before for words in training for before in ["", *words])
    rest = single.total() + len(single) + 1
    expected = []
    for (doc_id, _), words in zip(rows, training, strict=True):
        steps = list(zip(["", *words], [*words, None], strict=True))
        expected.append((doc_id or 0, len(steps), sum(np.log10((single[w] + 1) / rest) for _, w in steps), sum(
            np.log10(0.5 * pairs[b, w] / context[b] + 0.5 * (single[w] + 1) / rest) for b, w in steps)))
    found = sorted((r.doc_id or 0, r.n_known, r.base_score, r.score)
                   for r in language_model.scored_documents(docs, docs).collect())
    assert np.allclose([r[:3] for r in found], [r[:3] for r in sorted(expected)])
    # pair counts are known to a factor of two
    assert all(abs(r[3] - e[3]) <= np.log10(2) * r[1] for r, e in zip(found, sorted(expected), strict=True))
    assert abs(sum(r[3] for r in found) / sum(r[3] for r in expected) - 1) < 0.05


def test_looking_up_rare_pairs_takes_less_space_than_the_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORDS_SENT", 0)
    monkeypatch.setattr(language_model, "LEVELS_SENT", 0)
    texts = [prose(seed, 20_000) for seed in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    made = []
    with recorded(made):
        found = language_model.scored_documents(docs, docs.limit(1))
    files = [file for path in made for file in Path(path.removeprefix("file:")).glob("*.parquet")]
    assert 0 < sum(file.stat().st_size for file in files) < sum(map(len, texts))
    assert found.count() == len(texts)


def test_filter_answers_with_the_magnitude_of_a_count():
    draw = np.random.default_rng(5)
    gram = np.unique(draw.integers(0, 2**63, 40_000, dtype=np.uint64) << np.uint64(1) | np.uint64(1))
    n = 2 ** draw.geometric(0.5, len(gram)) - 1
    part = {"section": [0], "size": [len(gram)], "grams": [language_model._packed(gram)], "counts": [language_model._packed(n)]}
    model = language_model._modelled(pa.table(part))
    found = language_model.Lookup(model, 0).pairs(gram)
    assert (found >= n / 2).all()  # an entry is never missed
    assert (found > 2 * n).mean() < 0.03
    unseen = draw.integers(0, 2**63, 40_000, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
    assert (language_model.Lookup(model, 0).pairs(unseen) > 0).mean() < 0.03


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(f"{c}{i}" for i in range(100)) for c in "abc"]
    rows = [(7, texts[0]), (7, texts[1]), (3, texts[0] + " end"), (None, texts[1]), (None, texts[2]),
            (None, texts[2] + " end"), (None, None), (9, " "), (9, "")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = counted(kept)
    assert found - Counter([rows[4], rows[5]]) == Counter([rows[1], rows[2], *rows[6:]])
    assert len(kept) == 6  # and one of the two near copies without an id


def test_stages_keep_the_columns(spark, docs, scratch_dir):
    spark.createDataFrame([(1, "some item that nobody repeats")], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {3, 4, 15}


def test_stages_delete_working_tables_that_nobody_reads(spark, docs, scratch_dir):
    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch_dir)
    made = [path.removeprefix("file:") for path in corpus_pipeline._working]
    assert made and all(map(os.path.exists, made))
    cut = corpus_pipeline.new_passages(spark, kept, scratch_dir)  # still reads them
    assert cut.count() and any(map(os.path.exists, made))
    cut.write.parquet(f"{scratch_dir}/cut")
    corpus_pipeline.good_documents(spark, spark.read.parquet(f"{scratch_dir}/cut"), scratch_dir).count()
    assert not any(map(os.path.exists, made))


def test_long_pieces_are_not_remembered(tokenizer_dir, monkeypatch):
    encoder = tokens.Encoder(tokenizer_text("byte_bpe_50k.json", tokenizer_dir))
    wide = pa.array([f"a b word{i} " * 50 + "x" * 4000 + str(i) for i in range(50)])  # with a non-breaking space
    first, again = encoder.ids_of(wide), encoder.ids_of(wide)
    assert all(np.array_equal(a, b) for a, b in zip(first, again, strict=True))
    assert encoder.known.nbytes < 5000 and max(map(len, encoder.known.to_pylist())) <= tokens.LONG_PIECE
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 10_000)
    for start in range(0, 5000, 500):
        encoder.ids_of(pa.array([" ".join(f"common new{i}" for i in range(start, start + 500))]))
        assert encoder.known.nbytes < 20_000
    assert " common" in encoder.known.to_pylist()


def test_packed_pieces_are_those_of_their_document(docs, rows, tokenizer_dir):
    definition = tokenizer_text("byte_bpe_50k.json", tokenizer_dir)
    library = Tokenizer.from_str(definition)
    ids = defaultdict(list)
    for i, t in rows:
        ids[i].append([*library.encode(t or "", add_special_tokens=False).ids, 1])
    for r in packing.packed_sequences(docs, definition).collect():
        piece = [i for i in ids[r.doc_id] if i[r.start:r.start + r.length] == r.ids and len(i) == r.doc_tokens]
        assert piece and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
