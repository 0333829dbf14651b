"""Quality rules with line labels from a linear-chain conditional random field.

Fixed rules reject very short and highly repetitive texts. For the rest, every
line is labelled content or boilerplate by Viterbi decoding, and the share of
words on content lines decides whether the document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.llm import texts as tx

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5

#: Documents that the line model is fitted on, at most.
TRAINING_DOCUMENTS = 1500
#: Lines that the line model is fitted on, at most.
TRAINING_LINES = 200_000
#: Training sequences are cut into pieces of this many lines.
SEQUENCE_LINES = 16

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
DIGITS = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?;:~^_=+\\/@", dtype=np.uint8))

#: Per line: bias, length, symbols, upper case, digits, marks, repeated words, lone symbols, repeated line.
N_FEATURES = 9

#: A line of a poor document counts as content in training if the odds for it are above e to this power.
CLEARLY_CONTENT = 3.0

STATS_SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                "n_repeat_words bigint, base_failed boolean, content_share double, kept boolean")


@dataclass
class LineModel:
    """Scores of the labels boilerplate (0) and content (1): by line feature, and by pair of neighbours."""

    emission: np.ndarray
    transition: np.ndarray


@dataclass
class Measured:
    """Counts per text and features per line of one slice of texts."""

    stats: dict[str, np.ndarray]
    features: np.ndarray
    line_counts: np.ndarray
    line_words: np.ndarray


def measure(texts: tx.Texts) -> Measured:
    data, bounds = texts.data, texts.bounds
    words, lines = tx.word_spans(texts), tx.line_spans(texts)
    word_hash = tx.span_hashes(data, words.starts, words.ends)
    inside = tx.not_space(data)
    word_chars = tx.text_sums(tx.code_points(data) & inside, bounds)
    n_words = words.counts

    windows, at = tx.window_hashes(word_hash, n_words, REPEAT_WINDOW)
    windows = tx.mix(windows + words.owners[at].astype(np.uint64))
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(word_hash) + 1, dtype=np.int64)
    if len(again):
        hits = at[np.isin(windows, again)]
        covered[hits] += 1
        covered[hits + REPEAT_WINDOW] -= 1
    repeated = tx.text_sums(np.cumsum(covered[:-1]) > 0, words.firsts)

    first_word = np.searchsorted(words.starts, lines.starts)
    last_word = np.searchsorted(words.starts, lines.ends)
    line_words = last_word - first_word
    line_key = tx.mix(tx.span_hashes(data, lines.starts, lines.ends) + lines.owners.astype(np.uint64))
    order = np.argsort(line_key, kind="stable")
    copy = np.zeros(len(line_key), dtype=bool)
    copy[order[1:]] = line_key[order[1:]] == line_key[order[:-1]]
    copy &= line_words > 0

    same = np.zeros(len(word_hash), dtype=bool)
    same[1:] = word_hash[1:] == word_hash[:-1]
    size = np.maximum(tx.span_sums(inside, lines.starts, lines.ends), 1)

    def share(table: np.ndarray) -> np.ndarray:
        return tx.span_sums(table[data], lines.starts, lines.ends) / size

    def word_share(flags: np.ndarray) -> np.ndarray:
        return tx.span_sums(flags, first_word, last_word) / np.maximum(line_words, 1)

    lone = (words.ends - words.starts == 1) & SYMBOLS[data[words.starts]]
    upper, lower = share(UPPER), share(LOWER)
    features = np.column_stack([
        np.ones(len(size)), np.log1p(line_words) / 5, 5 * share(SYMBOLS), upper / np.maximum(upper + lower, 1e-9),
        share(DIGITS), 5 * share(MARKS), 5 * word_share(same), 5 * word_share(lone), copy,
    ])
    stats = {"n_words": n_words, "word_chars": word_chars, "n_symbols": tx.text_sums(SYMBOLS[data], bounds),
             "n_dup_lines": tx.text_sums(copy, lines.firsts), "n_repeat_words": repeated}
    return Measured(stats, features, lines.counts, line_words)


def decode(scores: np.ndarray, counts: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Viterbi labels of many line sequences at once; ``scores`` has a row per line.

    Sequences advance together, longest first, so each step works on the ones
    that still have lines.
    """
    labels = np.zeros(len(scores), dtype=np.int8)
    order = np.argsort(-counts, kind="stable")
    first, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes.max(initial=0) + 1))
    back = np.zeros((len(scores), 2), dtype=np.int8)
    best = scores[first]
    final = best.copy()
    for step, n in enumerate(active[1:].tolist(), 1):
        ways = best[:n, :, None] + transition
        back[first[:n] + step] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[first[:n] + step]
        final[:n] = best
    now = final.argmax(axis=1).astype(np.int8)
    for step in range(len(active) - 1, -1, -1):
        at = first[:active[step]] + step
        labels[at] = now[:len(at)]
        now[:len(at)] = back[at, now[:len(at)]]
    return labels


def content_shares(measured: Measured, model: LineModel) -> np.ndarray:
    """Share of each text's words that stand on content lines; 0 without words."""
    labels = decode(measured.features @ model.emission, measured.line_counts, model.transition)
    bounds = np.concatenate(([0], np.cumsum(measured.line_counts)))
    content = tx.text_sums(measured.line_words * labels, bounds)
    return content / np.maximum(measured.stats["n_words"], 1)


def fit_chain(features: np.ndarray, labels: np.ndarray, mask: np.ndarray, chained: bool,
              steps: int = 200, penalty: float = 1e-4) -> LineModel:
    """Maximum-likelihood random field over padded sequences (sequence, line, feature).

    Gradients come from the forward-backward recursion; ``chained=False`` keeps
    neighbouring labels independent.
    """
    length = features.shape[1]
    truth = np.eye(2)[labels] * mask[..., None]
    pairs = mask[:, 1:] * mask[:, :-1]
    seen_pairs = np.einsum("nti,ntj,nt->ij", truth[:, :-1], truth[:, 1:], pairs)
    total = max(mask.sum(), 1)
    weights = np.zeros((features.shape[2] + 2, 2))
    speed, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        emission, transition = weights[:-2], weights[-2:]
        scores = (features @ emission) * mask[..., None]
        forward, backward = scores.copy(), np.zeros_like(scores)
        if chained:
            for t in range(1, length):
                last = forward[:, t - 1]
                moved = np.logaddexp(last[:, :1] + transition[0], last[:, 1:] + transition[1]) + scores[:, t]
                forward[:, t] = np.where(mask[:, t, None] > 0, moved, last)
            for t in range(length - 2, -1, -1):
                coming = scores[:, t + 1] + backward[:, t + 1]
                moved = np.logaddexp(coming[:, :1] + transition[:, 0], coming[:, 1:] + transition[:, 1])
                backward[:, t] = np.where(mask[:, t + 1, None] > 0, moved, backward[:, t + 1])
        norm = np.logaddexp(*np.moveaxis(forward + backward, 2, 0))[..., None]
        chance = np.exp(forward + backward - norm) * mask[..., None]
        slope = np.zeros_like(weights)
        slope[:-2] = np.einsum("ntf,nts->fs", features, truth - chance)
        if chained:
            joint = np.exp(forward[:, :-1, :, None] + transition + (scores + backward)[:, 1:, None, :] - norm[:, 1:, :, None])
            slope[-2:] = seen_pairs - np.einsum("ntij,nt->ij", joint, pairs)
        slope = slope / total - penalty * weights
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        weights = weights + 0.2 * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(weights[:-2], weights[-2:])


def fit_lines(features: np.ndarray, counts: np.ndarray, good: np.ndarray) -> LineModel:
    """Line model from document labels.

    Lines first take the label of their document. A model without chaining then
    finds the lines of poor documents that look like those of good ones, and
    the chained model is fitted on the corrected labels. Without documents of
    both kinds every line counts as content.
    """
    if not len(good) or good.all() or not good.any():
        return LineModel(np.vstack([[0.0, 1.0], np.zeros((N_FEATURES - 1, 2))]), np.zeros((2, 2)))
    place = np.arange(len(features)) - np.repeat(np.cumsum(counts) - counts, counts)
    opens = place % SEQUENCE_LINES == 0
    row, column = np.cumsum(opens) - 1, place % SEQUENCE_LINES
    padded = np.zeros((int(opens.sum()), SEQUENCE_LINES, features.shape[1]))
    mask, labels = np.zeros(padded.shape[:2]), np.zeros(padded.shape[:2], dtype=np.int64)
    line_good = np.repeat(good, counts)
    padded[row, column], mask[row, column], labels[row, column] = features, 1.0, line_good
    plain = fit_chain(padded, labels, mask, chained=False)
    looks_good = features @ (plain.emission[:, 1] - plain.emission[:, 0]) > CLEARLY_CONTENT
    labels[row, column] = line_good | looks_good
    return fit_chain(padded, labels, mask, chained=True)


def train_line_model(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     label: str = "quality") -> LineModel:
    """Fit the line model on at most ``TRAINING_DOCUMENTS`` labelled documents,
    picked by the hash of their key, and ``TRAINING_LINES`` of their lines."""
    picked = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("picked_key")).agg(F.max(F.col(label).cast("int")).alias("good"))
              .orderBy(F.xxhash64("picked_key"), "picked_key").limit(TRAINING_DOCUMENTS))
    sample = (documents.select(F.col(key).alias("picked_key"), F.col(text).alias("text"))
              .join(F.broadcast(picked), "picked_key").select("good", "text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column(0).to_numpy()
            for part in tx.slices(batch.column(1)):
                found = measure(part)
                opens = np.zeros(len(found.features), dtype=bool)
                opens[(np.cumsum(found.line_counts) - found.line_counts)] = True
                yield pa.RecordBatch.from_pydict({
                    "good": np.repeat(good[part.first:part.first + len(part)], found.line_counts),
                    "opens": opens, "features": list(found.features)})

    rows = sample.mapInArrow(measured, "good int, opens boolean, features array<double>").limit(TRAINING_LINES).toArrow()
    if not rows.num_rows:
        return fit_lines(np.zeros((0, N_FEATURES)), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    opens = rows.column("opens").to_numpy().copy()
    opens[0] = True
    first = np.flatnonzero(opens)
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    return fit_lines(features, np.diff(np.append(first, len(opens))), rows.column("good").to_numpy()[first].astype(np.int64))


def judge(column: pa.Array, model: LineModel) -> dict[str, np.ndarray]:
    """Counts and verdict of each text, by column of ``STATS_SCHEMA``."""
    found = []
    for part in tx.slices(column):
        measured = measure(part)
        stats = measured.stats
        failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])
        share = content_shares(measured, model)
        found.append(stats | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= MIN_CONTENT_SHARE)})
    names = [field.split()[0] for field in STATS_SCHEMA.split(", ")]
    return {name: np.concatenate([part[name] for part in found]) if found else np.zeros(0) for name in names}


def quality_report(documents: DataFrame, model: LineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict per document.

    A null or empty text has no words and fails the fixed rules. Repeated rows
    are judged one by one; other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = judge(batch.column(1), model)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.values())], ["key", *columns])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(judged, f"key {kind}, {STATS_SCHEMA}").withColumnRenamed("key", key)


def keep_good(documents: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """The documents that pass, with all their columns unchanged.

    Only texts are sent to Python, and only verdicts come back. A null or empty
    text does not pass; repeated rows are judged one by one.
    """
    @F.arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        return pa.array(judge(texts, model)["kept"].astype(bool))

    return documents.where(passes(F.col(text)))
