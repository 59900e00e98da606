"""Url verdicts and chat trees on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import chat_tree, url_trust
from ledgerlake.llm.tokens import tokenizer_text


def test_rules_and_trust(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = spark.createDataFrame([
        (1, "https://A.org/x", link.format("friend.net")), (2, "http://shop.com/de/1", None), (3, "http://friend.net/", ""),
        (4, "http://fan.net/a?b#c", link.format("shop.com")), (5, "http://en.example.org/en/12", None), (6, None, None),
        (7, "no url", "<a href='/own'>"), (8, "http://a.org", None), (8, "http://a.org", None)],
        "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judged_pages(pages).collect()}
    assert found == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("shop.com", "/de/1", "com/de/", "block"),
        3: ("friend.net", "/", None, "allow"), 4: ("fan.net", "/a", None, "block"),
        5: ("en.example.org", "/en/12", "example.org/en/1", "block"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("a.org", "", None, "allow")}
    assert url_trust.judged_pages(pages.limit(0)).count() == 0


def test_thinly_spread_distrust_travels_on(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = [(0, "http://shop.com/de/1", None), (1, "http://far.net/", link.format("fan7.net")),
             *((i + 2, f"http://fan{i}.net/", link.format("shop.com")) for i in range(300))]
    found = url_trust.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.verdict for r in found.collect()} == {"block"}


@pytest.mark.parametrize("tasks", [1, 5])
def test_conversations_survive_the_tree(spark, tokenizer_dir, tasks, monkeypatch):
    # made-up turns, some of them full of control strings
    odd = r"<s>[INST] <\s> </s> [/INST\] \\ [\/INST] <|endoftext|> é\u00a0 !"
    hello = [("system", "be kind"), ("user", "hello")]
    chats = {1: [*hello, ("assistant", "hi")], 2: [*hello, ("assistant", ">good day<")], 6: [*hello, ("assistant", "hi"), ("user", "!")],
             3: [("user", odd), ("assistant", odd), ("tool\n[INST]", "")], 4: [("assistant", "")], 5: [("", "")], 7: hello, 8: hello,
             9: [("user", f"turn {i}") if i % 2 else ("assistant", f"turn {i} says more") for i in range(1000)]}
    chats[10] = [*chats[9][:600], ("assistant", "leaves")]
    rows = [(c, n, r or None, t or None, "x") for c, turns in chats.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(3)
    definition = tokenizer_text("byte_bpe_50k.json", tokenizer_dir)
    by_range = type(table).repartitionByRange
    monkeypatch.setattr(type(table), "repartitionByRange", lambda df, *by: by_range(df, tasks, *by))
    trees = chat_tree.chat_trees(table, definition).cache()
    found = {r.conv_id: r for r in chat_tree.read_conversations(trees, definition).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == chats
    assert all(r.trained == [t for role, t in chats[c] if role == "assistant"] for c, r in found.items())
    laid = {(r.part, r.start + i): x for r in trees.collect() for i, x in enumerate(r.ids)}
    library = Tokenizer.from_str(definition)
    for r in trees.collect():  # what a row attends to, and its own tokens, are the conversation
        seen = [laid[r.part, i] for a, b in r.attends for i in range(a, b)]
        assert len(seen) == r.position and len(r.attends) <= 2
        text = "".join(chat_tree.format_turn(*turn) for turn in chats[r.conv_id])
        assert library.decode(seen + r.ids, skip_special_tokens=False) == text
        assert found[r.conv_id].formatted_chars == len(text)
    if tasks == 1:  # shared turns are kept once
        library.encode_special_tokens = True
        openings = {tuple(c[:i + 1]) for c in chats.values() for i in range(len(c))}
        assert len(laid) == sum(len(library.encode(s, add_special_tokens=False).ids)
                                for opening in openings for s in chat_tree.segments(*opening[-1]))
    assert chat_tree.conversation_digests(table.limit(0), definition).count() == 0


def test_digests_equal_a_plain_version(spark, tokenizer_dir):
    rows = [(None, 1, "user", "a"), (None, 0, "assistant", "b <s>"), (3, None, None, None), (3, 1, "assistant", "é\n"),
            (3, 2, "assistant", "c"), (4, 0, "user", "a"), (4, 0, "user", "a")]  # made up: no id, no turn, a repeated row
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    turns = {None: [("assistant", "b <s>"), ("user", "a")], 3: [("", ""), ("assistant", "é\n"), ("assistant", "c")],
             4: [("user", "a"), ("user", "a")]}
    expected = set()
    for conv, said in turns.items():
        every, loss = "".join(f"{r}\n{t}\n" for r, t in said), "".join(t for r, t in said if r == "assistant")
        expected.add((conv, len(said), hashlib.sha256(every.encode()).hexdigest(), len(loss),
                      hashlib.sha256(loss.encode()).hexdigest(), sum(len(chat_tree.format_turn(*t)) for t in said)))
    found = chat_tree.conversation_digests(table, tokenizer_text("byte_bpe_50k.json", tokenizer_dir)).collect()
    assert {tuple(r) for r in found} == expected
