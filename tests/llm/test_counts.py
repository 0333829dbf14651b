"""Token counts, packing, text quality and URL verdicts against plain versions
of the same rules, on made-up texts with repeated rows and odd characters."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from teleflow.llm import bloom, packing, quality, token_counts, urls, words
from tests.llm.test_corpus import documents, prose, tokenizer

SPACE = r"[^\x20\x09-\x0D]+"


def odd_texts():
    rnd = random.Random(8)
    pieces = ["word", "Word's", "中文", "é", "#", "<|im_end|>", "\n", "\u00a0", "\u2028", "\t", "x1,2", "...", "[UNK]"]
    texts = [" ".join(rnd.choices(pieces, k=rnd.randint(0, 60))) for _ in range(60)]
    return [None, "", " \n ", "a" * 30_000, *texts, texts[0], "same line here\n" * 12, " ".join(prose(1, 40)) + "\n" + " ".join(prose(2, 9000))]


def encoded(path, texts):
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(path)
    tool.no_truncation()
    tool.no_padding()
    return [tool.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_token_counts_equal_the_library(spark):
    path, texts = tokenizer("word_bpe_49k.json"), odd_texts()
    expected = {i: (len((text or "").encode()), len(ids), len(ids) > 2048) for i, (text, ids) in enumerate(zip(texts, encoded(path, texts)))}
    for frequent in (0, 1000):
        found = token_counts.token_counts(documents(spark, texts), path, frequent_words=frequent).collect()
        assert {row.doc_id: (row.n_bytes, row.n_tokens, row.over_limit) for row in found} == expected
    assert token_counts.token_counts(documents(spark, texts).limit(0), path).count() == 0


def test_packed_pieces_hold_every_token(spark):
    import zlib

    path, texts = tokenizer("word_bpe_49k.json"), odd_texts()
    rows = packing.packed_documents(documents(spark, texts), path).collect()
    expected = {}
    for i, ids in enumerate(encoded(path, texts)):
        ids = [*ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start:start + 4096], dtype="<u4")
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in rows} == expected
    sequences = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 4096


def most_memory(work):
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_counting_words_takes_little_memory():
    rnd = np.random.default_rng(4)
    texts = [" ".join(map(str, rnd.integers(0, 50_000, 20_000).tolist())) for _ in range(160)]
    batch = pa.RecordBatch.from_pydict({"text": [None, "", *texts]})
    found, memory = most_memory(lambda: list(words.count_words([batch])))
    counts = Counter()
    for part in found:
        names = part.column("word").to_pylist()
        assert len(set(names)) == len(names) == len(set(part.column("hash").to_pylist()))
        counts.update(dict(zip(names, part.column("n").to_pylist())))
    assert counts == Counter(word for text in texts for word in text.split())
    assert memory < 4 * batch.nbytes


def test_filters_are_fetched_without_row_objects(spark):
    hashes = spark.range(300_000).select(F.xxhash64("id").alias("hash"))
    made, memory = most_memory(lambda: bloom.build_filter(hashes))
    assert made.has(hashes.limit(1000).toArrow().column("hash").to_numpy().view(np.uint64)).all()
    assert memory < 4 * made.blocks.nbytes


def plain_quality(text):
    text = text or ""
    words, lines = re.findall(SPACE, text), [line for line in text.split("\n") if re.search(SPACE, line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + step for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for step in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_counts(spark):
    texts = odd_texts()
    frame = documents(spark, texts)
    model = quality.train_line_model(frame, spark.createDataFrame([], "doc_id bigint, quality int"))
    found = {row.doc_id: row for row in quality.quality_report(frame, model).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for i, r in found.items()} == {
        i: plain_quality(text) for i, text in enumerate(texts)}
    twice = frame.union(frame).withColumn("kept", F.lit("clash"))
    assert sorted(row.doc_id for row in quality.keep_good(twice, model).collect()) == sorted([i for i, r in found.items() if r.kept] * 2)


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(rule), rule, verdict) for rule, verdict in rules for name, start in [rule.split("/", 1)]
               if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_url_verdicts(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    rnd = random.Random(3)
    made = [rnd.choice(["http://", "x://", "", "://"]) + rnd.choice(["", "www.", "a.b.", "WWW."]) + rnd.choice(["example.com", "Example.com", "com", "net", "x.net", "examplecom", ""])
            + rnd.choice(["", "/", "/en/", "/en", "/es/x", "?/en/", "#a", "/en/?q=://"]) for _ in range(300)]
    made += [None, "", "http://" + "a." * 30_000 + "com/"]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id bigint, url string")
    found = urls.filter_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in found} == {i: plain_verdict(url, rules) for i, url in enumerate(made)}
