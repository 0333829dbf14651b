"""SentencePiece encoding and decoding in numpy batches.

A text is cut between characters that stand side by side in no piece, since no
piece can cross such a place. Each distinct chunk is then encoded once. Chunks
of one length advance together: hashes of their substrings probe the sorted
piece table, and every step merges the best-scored pair of each chunk. That is
how byte-pair models define their result; a best path over the piece scores
gives other ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.llm import texts as tx
from teleflow.llm.words import ranges

SPACE_MARK = "▁"

#: Longer chunks are merged one by one with a queue, in n log n steps.
LONGEST_BATCHED = 64
#: Characters of chunks that are merged at once.
BATCH_CHARS = 1 << 19
#: Bytes of text that are encoded at once; the arrays for them take over 100 times as much.
SLICE_BYTES = 1 << 20

_NO_PIECE = -np.inf
_BASE = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def running_hashes(chunks: np.ndarray) -> np.ndarray:
    """Sums of characters times powers of a base, along each row, from 0 on."""
    sums = np.zeros((len(chunks), chunks.shape[1] + 1), dtype=np.uint64)
    np.cumsum((chunks.astype(np.uint64) + np.uint64(1)) * tx.powers(chunks.shape[1]), axis=1, out=sums[:, 1:])
    return sums


@dataclass
class Pieces:
    """The pieces of a model: sorted hashes with scores and ids, neighbouring
    characters inside pieces, and the bytes each id stands for."""

    hashes: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    neighbours: np.ndarray
    first_byte: int
    unknown: int
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash in the table, and whether it is there."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return place, self.hashes[place] == hashes

    def scored(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Score of the piece between ``starts`` and ``ends`` of each row, minus infinity if there is none."""
        place, hit = self.find(substring_hashes(sums, starts, ends))
        return np.where(hit, self.scores[place], _NO_PIECE)


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    back = tx.powers(sums.shape[1], pow(int(_BASE), -1, 1 << 64))
    found = np.take_along_axis(sums, ends, axis=1) - np.take_along_axis(sums, starts, axis=1)
    return tx.mix(found * back[starts] + (ends - starts).astype(np.uint64))


def read_pieces(path: str) -> Pieces:
    """Load a byte-pair model whose only normalisation is to mark spaces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if model.normalize("ﬁ  a ") != f"{SPACE_MARK}ﬁ{SPACE_MARK * 2}a{SPACE_MARK}":
        raise ValueError(f"{path} changes texts before it cuts them, which is not supported")
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    is_byte = np.array([model.is_byte(i) for i in range(len(names))])
    usual = [i for i in range(len(names)) if not (is_byte[i] or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    hashes, neighbours = [], []
    for i in usual:
        points = code_points(names[i])
        size = np.array([[len(points)]])
        hashes.append(substring_hashes(running_hashes(points[None]), np.zeros_like(size), size)[0, 0])
        neighbours.append(pair_keys(points))
    order = np.argsort(np.array(hashes))
    ids = np.array(usual, dtype=np.int32)[order]
    plain = set(usual)
    raw = [bytes([int(names[i][3:5], 16)]) if is_byte[i] else names[i].replace(SPACE_MARK, " ").encode() if i in plain else b""
           for i in range(len(names))]
    sizes = np.array([len(piece) for piece in raw])
    return Pieces(np.array(hashes)[order], np.array([model.get_score(int(i)) for i in ids]), ids,
                  np.unique(np.concatenate(neighbours)), int(np.argmax(is_byte)) if is_byte.any() else -1, model.unk_id(),
                  np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes)


def pair_keys(points: np.ndarray) -> np.ndarray:
    """One number per two neighbouring characters."""
    wide = points.astype(np.int64)
    return (wide[:-1] << 21) | wide[1:]


def merge_batch(chunks: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of chunks of one length (a row each): rows and starts, in order."""
    count, length = chunks.shape
    sums = running_hashes(chunks)
    rows = np.arange(count)
    bounds = np.tile(np.arange(length + 1), (count, 1))
    scores = pieces.scored(sums, bounds[:, :-2], bounds[:, 2:])
    done = []
    while True:
        width = bounds.shape[1]
        best = scores.argmax(axis=1) if width > 2 else np.zeros(len(rows), dtype=np.int64)
        alive = scores[np.arange(len(rows)), best] > _NO_PIECE if width > 2 else np.zeros(len(rows), dtype=bool)
        done.append((np.repeat(rows[~alive], width - 1), bounds[~alive, :-1].ravel()))
        if not alive.any():
            break
        rows, bounds, scores, sums, best = rows[alive], bounds[alive], scores[alive], sums[alive], best[alive]
        bounds = bounds[np.arange(width) != best[:, None] + 1].reshape(len(rows), width - 1)
        scores = scores[np.arange(width - 2) != best[:, None]].reshape(len(rows), width - 3)
        for pair in (best - 1, best):
            some = np.flatnonzero((pair >= 0) & (pair < width - 3))
            at = pair[some]
            scores[some, at] = pieces.scored(sums[some], bounds[some, at][:, None], bounds[some, at + 2][:, None])[:, 0]
    owners, starts = (np.concatenate(column) for column in zip(*done))
    order = np.lexsort((starts, owners))
    return owners[order], starts[order]


def merge_long(chunk: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Starts of the symbols of one long chunk."""
    sums = running_hashes(chunk[None])
    size = len(chunk)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    firsts = np.arange(size - 1)[None]
    queue = [(-score, at, at + 2) for at, score in enumerate(pieces.scored(sums, firsts, firsts + 2)[0].tolist()) if score > _NO_PIECE]
    heapq.heapify(queue)
    gone = bytearray(size + 1)

    def offer(at: int) -> None:
        if at >= 0 and after[at] < size:
            end = after[after[at]]
            score = pieces.scored(sums, np.array([[at]]), np.array([[end]]))[0, 0]
            if score > _NO_PIECE:
                heapq.heappush(queue, (-score, at, end))

    while queue:
        _, at, end = heapq.heappop(queue)
        if gone[at] or after[at] >= size or after[after[at]] != end:
            continue
        gone[after[at]] = 1
        after[at] = end
        if end < size:
            before[end] = at
        offer(before[at])
        offer(at)
    return np.flatnonzero(np.frombuffer(gone, dtype=np.uint8)[:size] == 0)


def encode_chunks(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of chunks of ``points`` one after another, and how many each has."""
    found = []
    for size in np.unique(sizes).tolist():
        same = np.flatnonzero(sizes == size)
        step = max(1, BATCH_CHARS // size)
        for some in (same[first:first + step] for first in range(0, len(same), step)):
            chunks = points[starts[some][:, None] + np.arange(size)]
            if size <= LONGEST_BATCHED:
                owners, firsts = merge_batch(chunks, pieces)
            else:
                merged = [merge_long(chunk, pieces) for chunk in chunks]
                owners, firsts = np.repeat(np.arange(len(merged)), [len(part) for part in merged]), np.concatenate(merged)
            lasts = np.append(firsts[1:], size)
            lasts[np.append(owners[1:] != owners[:-1], True)] = size
            sums = running_hashes(chunks)
            back = tx.powers(size + 1, pow(int(_BASE), -1, 1 << 64))
            hashes = tx.mix((sums[owners, lasts] - sums[owners, firsts]) * back[firsts] + (lasts - firsts).astype(np.uint64))
            place, hit = pieces.find(hashes)
            ids = np.where(hit, pieces.ids[place], pieces.unknown)
            spread = np.ones(len(ids), dtype=np.int64)
            missing = np.flatnonzero(~hit) if pieces.first_byte >= 0 else np.zeros(0, dtype=np.int64)
            raw = [chr(point).encode() for point in chunks[owners[missing], firsts[missing]].tolist()]
            spread[missing] = [len(part) for part in raw]
            at = np.cumsum(spread) - spread
            ids = np.repeat(ids, spread)
            ids[ranges(at[missing], spread[missing])] = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.int32) + pieces.first_byte
            found.append((some[np.repeat(owners, spread)], ids))
    owners, ids = (np.concatenate(column) for column in zip(*found))
    return ids[np.argsort(owners, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(sizes))


def encode_texts(texts: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after another, and how many each has."""
    marked = [SPACE_MARK + text.replace(" ", SPACE_MARK) if text else "" for text in texts]
    points = code_points("".join(marked))
    if not len(points):
        return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
    bounds = np.concatenate(([0], np.cumsum([len(text) for text in marked])))
    opens = np.ones(len(points), dtype=bool)
    keys = pair_keys(points)
    place = np.minimum(np.searchsorted(pieces.neighbours, keys), len(pieces.neighbours) - 1)
    opens[1:] = pieces.neighbours[place] != keys
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(points))
    _, once, which = np.unique(tx.span_hashes(points, starts, ends), return_index=True, return_inverse=True)
    ids, sizes = encode_chunks(points, starts[once], (ends - starts)[once], pieces)
    firsts = np.cumsum(sizes) - sizes
    return ids[ranges(firsts[which], sizes[which])], tx.text_sums(sizes[which], np.searchsorted(starts, bounds))


def decode_ids(ids: np.ndarray, counts: np.ndarray, pieces: Pieces) -> list[str]:
    """The texts of ``counts`` ids each. Bytes that are no UTF-8 become replacement characters."""
    sizes = pieces.sizes[ids]
    data = pieces.data[ranges(pieces.starts[ids], sizes)].tobytes()
    bounds = np.concatenate(([0], np.cumsum(tx.text_sums(sizes, np.concatenate(([0], np.cumsum(counts)))))))
    return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def encoded_slices(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, ids and how many each text has, for small runs of texts (key, text)."""
    for batch in batches:
        for part in tx.slices(batch.column(1), SLICE_BYTES):
            ids, counts = encode_texts(tx.spans_of(part.data, part.bounds[:-1], part.bounds[1:]), pieces)
            yield batch.column(0).slice(part.first, len(part)), ids, counts


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids))


def encode_documents(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of each text (key and ``ids``), without begin and end marks.

    With ``decoded`` also the ``text`` that the ids stand for, made in the same
    pass, which shows whether a corpus survives encoding. A null or empty text
    has no ids. Repeated rows are encoded one by one; other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    pieces = documents.sparkSession.sparkContext.broadcast(read_pieces(model))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, counts in encoded_slices(batches, pieces.value):
            columns = {"key": keys, "ids": id_lists(ids, counts)}
            if decoded:
                columns["text"] = pa.array(decode_ids(ids, counts, pieces.value), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, ids array<int>" + (", text string" if decoded else "")
    return rows.mapInArrow(encoded, schema).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text of each list of ids (key, ``ids`` and ``text``).

    Null or empty lists give empty texts. Space marks that a text held as
    characters come back as spaces.
    """
    rows = encoded.select(F.col(key).alias("key"), F.coalesce(ids, F.array().cast("array<int>")).alias("ids"))
    pieces = encoded.sparkSession.sparkContext.broadcast(read_pieces(model))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            counts = np.diff(lists.offsets.to_numpy())
            texts = decode_ids(lists.flatten().to_numpy(), counts, pieces.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.string())], ["key", "ids", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decoded, f"key {kind}, ids array<int>, text string").withColumnRenamed("key", key)
