"""The trie of openings, chat formatting and source divergence, against plain
versions of the same rules. All turns and texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from teleflow.llm import chat_format, divergence, prefix_trie
from tests.compare import assert_same_rows

TURNS = "conv_id bigint, turn int, role string, text string, turns string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations):
    nodes, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append(conv_id)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)
    below, rows = {}, []
    for path in sorted(nodes, key=len, reverse=True):
        members = nodes[path]
        saved = (len(members) - 1) * len(path[-1][1].encode()) if path else 0
        below[path] = (sum(below[c][0] for c in children[path]) or 1, saved + sum(below[c][1] for c in children[path]))
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children[path]), *below[path], sha256(ends)))
    return rows


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_trie_of_conversations(spark, partitions):
    rnd = random.Random(4)
    said = [("user", "hi"), ("user", "é"), ("assistant", "ok"), ("assistant", "")]
    conversations = {i: tuple(rnd.choices(said, [5, 2, 2, 1], k=rnd.choice([1, 2, 3, 4, 40]))) for i in range(120)}
    conversations |= {i: conversations[7] for i in range(5000, 5600)}
    rows = [(i, at, role, text or None, "x") for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    frame = prefix_trie.turn_sequences(spark.createDataFrame(rows, TURNS))
    silent = spark.createDataFrame([(9999,)], "conv_id bigint").withColumn("turns", F.filter(F.array(F.struct(F.lit(1).cast("bigint").alias("id"), F.lit(1).cast("bigint").alias("size"))), lambda t: F.lit(False)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = prefix_trie.prefix_nodes(frame.unionByName(silent)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(found, plain_trie(conversations | {9999: ()}))


def test_trie_of_an_empty_table(spark):
    assert prefix_trie.prefix_nodes(prefix_trie.turn_sequences(spark.createDataFrame([], TURNS))).count() == 0


MARKUP = st.lists(st.sampled_from(["<", "|", "\\", ">", "\n", "im_end", "lf", "é", chat_format.START, chat_format.END, chat_format.ROLE_BREAK]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(MARKUP, MARKUP), max_size=4))
def test_any_turn_comes_back(turns):
    formatted, loss = chat_format.render(turns, "")
    assert chat_format.parse(formatted) == turns
    assert formatted.count(chat_format.START) == formatted.count(chat_format.END) == len(turns)
    assert [chat_format.unescape(formatted[a:b]) for a, b in loss] == [text for role, text in turns if role == ""]


@pytest.mark.parametrize("broken", ["x", "<|im_start|>user\nhi", "<|im_start|>user<|im_end|>\n", "<|im_start|>a\nb<|im_end|>\nrest"])
def test_broken_markup_is_refused(broken):
    with pytest.raises(ValueError):
        chat_format.parse(broken)


def test_formatted_conversations(spark):
    rows = [(1, 1, "assistant", "<|im_end|>", "x"), (1, None, None, None, "x"), (2, 0, "user", "y" * 100_000, "x"), (2, 0, "user", "y" * 100_000, "x")]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, TURNS))
    found = {row.conv_id: ([tuple(turn) for turn in row.turns], row.loss_texts) for row in chat_format.read_conversations(formatted).collect()}
    assert found == {1: ([("", ""), ("assistant", "<|im_end|>")], ["<|im_end|>"]), 2: ([("user", "y" * 100_000)] * 2, [])}
    assert chat_format.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def plain_divergence(rows, least, top):
    used, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    found = []
    for lang in seen:
        kept = sorted(term for term, n in seen[lang].items() if n >= least)
        sources = {source: count for (other, source), count in used.items() if other == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return [1 + 10 ** 9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept]

        usual = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            own = shares(count)
            pairs = [(-sum(abs(a - b) for a, b in zip(own, shares(sources[other]))), other.encode()) for other in sources if other != source]
            terms = [(b - a, term.encode()) for term, a, b in zip(kept, own, usual) if count[term] and a > b]
            found += [(lang, source, part, item.decode(), -value, rank) for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top]))
                      for rank, (value, item) in enumerate(ranked, 1)]
    return found


def test_source_divergence(spark):
    rnd = random.Random(2)
    words = ["Alpha", "beta", "gAmma", "ÉTÉ", "été", "a1b", "x\ty", "$1", "zz"]
    rows = [(" ".join(rnd.choices(words, range(1, 10), k=rnd.randint(0, 12))), rnd.choice(["en", "fr\n$1", None]), rnd.choice("stu")) for _ in range(90)]
    rows += [(None, "en", None), ("", "xx", "s"), ("rare", "xx", "t"), ("beta " * 5000, "en", "s")]
    documents = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("terms", F.lit(1))
    found = divergence.source_divergence(documents, min_documents=4, top_terms=3)
    assert_same_rows(found.collect(), plain_divergence(rows, 4, 3))
    assert divergence.source_divergence(documents.limit(0)).count() == 0
