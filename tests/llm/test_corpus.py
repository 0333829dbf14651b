"""Corpus operators on small rows, compared with plain versions of the same rules."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from teleflow.llm import fingerprints, licences, lines, near_duplicates, packing, pieces, secrets, urls

SCHEMA = "doc_id bigint, text string, removed string"
WORDS = [a + b + c + a for a in "bdfgklmn" for b in "aeiou" for c in "prstvwxyz"]


def documents(spark, texts):
    """Rows with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)


def prose(seed, size):
    return random.Random(seed).choices(WORDS, k=size)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_pieces_equal_the_library():
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    letters = random.Random(3)
    texts = ["", " ", "a  b ", "中文字符" * 30, "ab" * 3000, "\U0001F600\n\t\0", "<0x0A></s>", " " * 90 + "x"]
    texts += ["".join(letters.choices("abe tinhs  é中\n.<", k=letters.randint(1, 200))) for _ in range(300)]
    model = pieces.read_pieces(path)
    ids, counts = pieces.encode_texts(texts, model)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [part.tolist() for part in parts] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert pieces.decode_ids(ids, counts, model) == texts


def test_piece_round_trip_of_a_table(spark):
    path = tokenizer("piece_bpe_32k.model")
    rows = documents(spark, ["one two", None, "", "x" * 5000])
    found = pieces.decode_documents(pieces.encode_documents(rows, path), path)
    assert {row.doc_id: row.text for row in found.collect()} == {0: "one two", 1: "", 2: "", 3: "x" * 5000}


def test_licences_of_unseen_wordings(spark):
    model = licences.fit_licences([" ".join(prose(i, 15)) for i in range(300)])
    texts = ["Some code.\nThis library is released under the MIT License", "Available under the Apache License, Version 2.0",
             " ".join(prose(999, 40)), None, "", "Use"]
    found = {row.doc_id: (row.licences, row.notices) for row in licences.find_licences(documents(spark, texts), model).collect()}
    assert found == {0: ("mit", "1:mit"), 1: ("apache", "0:apache"), 2: ("", ""), 3: ("", ""), 4: ("", ""), 5: ("", "")}


def test_every_licence_notice_is_reported(spark):
    model = licences.fit_licences([" ".join(prose(i, 15)) for i in range(300)])
    texts = ["All rights reserved.", "Released under the ISC License.", "Made available under the Eclipse Public License 2.0"]
    found = {row.doc_id: row.licences for row in licences.find_licences(documents(spark, texts), model).collect()}
    assert found == {0: "reserved", 1: "unknown", 2: "unknown"}


def test_similar_documents_match_all_pairs(spark):
    texts = [None, "", "  ", "too short", "Too SHORT"]
    for seed in range(12):
        words = prose(seed, 20 + 30 * seed)
        texts += [" ".join(words), " ".join(words[:-2]), " ".join(words[len(words) // 3:])]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b in range(a):
            if left and 100 * len(left & sets[b]) >= 75 * len(left | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if name == high else name for name in group]
    found = near_duplicates.similar_documents(documents(spark, texts)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_one_row_per_group_stays(spark):
    one, other = " ".join(prose(1, 40)), " ".join(prose(2, 40))
    rows = [(None, one), (None, other), (3, other), (3, other), (4, ""), (None, None), (None, " ".join(prose(3, 40)))]
    found = near_duplicates.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[0], rows[2], *rows[4:]], key=str)


def test_repeated_lines_go(spark):
    shared, own = " ".join(prose(1, 12)), " ".join(prose(2, 12))
    found = lines.deduplicate_lines(documents(spark, [f"{own}\n{shared}", f"{shared.upper()}!\nshort line\n\n", None, "", "Short line.\n\nshort lines"]))
    assert found.columns == ["doc_id", "text", "removed", "removed_lines"]
    assert {row.doc_id: (row.text, row.removed_lines) for row in found.collect()} == {
        0: (f"{own}\n{shared}", 0), 1: ("short line\n\n", 1), 2: (None, 0), 3: ("", 0), 4: ("\nshort lines", 1)}


def test_lines_that_meet_are_compared(spark):
    words = prose(1, 12)
    edited = [*words[:5], "butb", *words[6:]]
    found = lines.deduplicate_lines(documents(spark, [" ".join(words), " ".join(edited)]))
    assert {row.doc_id: row.removed_lines for row in found.collect()} == {0: 0, 1: 1}


def test_edited_lines_meet(spark):
    """Recall of near copies, against the edit distance of all pairs."""
    choices, texts = random.Random(11), []
    for size in range(5, 51):
        for _ in range(5):
            words = choices.choices(WORDS, k=size)
            edited = list(words)
            for place in choices.sample(range(size), choices.randint(1, max(1, size // 4))):
                edited[place] = choices.choice(WORDS)
            texts += [" ".join(words), " ".join(edited)]
    rows = documents(spark, texts)
    limit = "cast(floor(0.25 * greatest(length(a.text), length(b.text))) as int)"
    near = (rows.alias("a").join(rows.alias("b"), F.expr(f"a.doc_id < b.doc_id and levenshtein(a.text, b.text, {limit}) >= 0"))
            .select("b.doc_id").distinct().count())
    removed = lines.deduplicate_lines(rows).where("removed_lines = 1").count()
    assert near >= 200
    assert 0.98 * near <= removed <= near


def test_lines_with_one_word_in_common_do_not_meet():
    """However rare the word and however many the lines, or the work grows with their square."""
    texts = [" ".join(["extraordinarily", *[WORDS[line] + end for end in WORDS[:5]]]) for line in range(300)]
    part, = lines.tx.slices(pa.array(texts))
    entries, nodes, _ = lines.line_entries(part)
    assert len(set(nodes.tolist())) == 300
    assert len(np.unique(entries)) == len(entries)


def test_edit_distance_equals_the_plain_one():
    def plain(one, other):
        row = list(range(len(other) + 1))
        for i, a in enumerate(one, 1):
            before, row[0] = row[0], i
            for j, b in enumerate(other, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
        return row[-1]

    letters = random.Random(5)
    for _ in range(2000):
        one, other = ["".join(letters.choices("abé中", k=letters.randint(0, 12))) for _ in range(2)]
        distance = plain(one, other)
        assert [lines.within_distance(one, other, most) for most in range(13)] == [most >= distance for most in range(13)]


def test_near_documents_match_all_pairs(spark):
    texts = []
    for seed in range(30):
        words = prose(seed, 200)
        texts += [" ".join(words), " ".join([*words[:40], "new", *words[41:120], "words", "here", *words[122:]])]
    rows = fingerprints.fingerprints(documents(spark, texts), ["doc_id"]).localCheckpoint()
    prints = {row.doc_id: row.fingerprint for row in rows.collect()}
    # Flipped bits on top, so that all distances occur.
    choices = random.Random(4)
    for i in range(60, 400):
        value = prints[i % 60] ^ sum(1 << bit for bit in choices.sample(range(63), choices.randint(0, 20)))
        prints[i] = value
    table = spark.createDataFrame(list(prints.items()), "doc_id bigint, fingerprint bigint")
    near = {i: sum(((a ^ b) % (1 << 64)).bit_count() <= fingerprints.NEAR_BITS for b in prints.values()) - 1
            for i, a in prints.items()}
    found = {row.doc_id: row.near_documents for row in fingerprints.near_document_counts(table, F.lit(True)).collect()}
    assert found == near
    alone = {row.doc_id: row.near_documents for row in fingerprints.near_document_counts(rows, F.lit(True)).collect()}
    assert alone == dict.fromkeys(range(60), 1)


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for this test.
    texts = ["é password = hunter22, bye", "token: abc", None, "", "AKIA" + "Z" * 16 + " " + "0f" * 12]
    rows = documents(spark, texts)
    found = {row.doc_id: row.spans for row in secrets.find_secrets(rows).collect()}
    assert found == {0: "assign:2:21", 1: "", 2: "", 3: "", 4: "access:0:20,hex:21:45"}
    masked = {row.doc_id: row.text for row in secrets.mask_secrets(rows).collect()}
    assert masked == {0: "é [secret], bye", 1: "token: abc", 2: None, 3: "", 4: "[secret] [secret]"}


def test_rows_with_one_key_are_masked_apart(spark):
    # Made-up passwords.
    texts = ["password=abcdefgh and more", "the password=ijklmnop", "the password=ijklmnop", None]
    rows = spark.createDataFrame([(key, text) for key in (1, None) for text in texts], "doc_id bigint, text string")
    found = [row.text for row in secrets.mask_secrets(rows).collect()]
    assert len(found) == 8 and found.count(None) == 2
    assert not any("abcd" in text or "mnop" in text for text in found if text)
    assert sum("and more" in text for text in found if text) == 2


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("shop.com/a/", "block")], "rule string, verdict string")
    pages = spark.createDataFrame([(0, "http://M.Shop.com/a/b?c"), (1, "https://shop.com/A/"), (2, None), (3, "shop.com/a/")],
                                  "page_id bigint, url string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in urls.filter_urls(pages, rules).collect()}
    assert found == {0: ("m.shop.com", "/a/b", "shop.com/a/", "block"), 1: ("shop.com", "/A/", "com/", "allow"),
                     2: ("", "", None, "allow"), 3: ("", "", None, "allow")}


def test_packed_sequences_have_no_gaps():
    lengths = np.random.default_rng(5).integers(1, 101, 500)
    sequence, offset = packing.best_two_fit(lengths, 100)
    for number in np.unique(sequence):
        inside = np.flatnonzero(sequence == number)
        inside = inside[np.argsort(offset[inside])]
        assert offset[inside].tolist() == (np.cumsum(lengths[inside]) - lengths[inside]).tolist()
        assert lengths[inside].sum() <= 100
    assert len(np.unique(sequence)) <= 1.03 * lengths.sum() / 100
