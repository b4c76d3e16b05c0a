"""Byte-level BPE encoding and decoding of text columns.

A text is cut by the split pattern. Each distinct piece is encoded once per task
by folding ranked merges over its bytes: the neighbouring pair whose joined bytes
have the lowest rank is merged until no pair has a rank. Decoding joins the bytes
of the tokens.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies this module reads.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

#: A space that belongs to a longer run of white space, so that a cut before it
#: could change how the run is split.
RUN_OF_SPACE = regex.compile(r" (?<=\s )(?!\S)")

#: Chunks and pieces a task remembers before it starts afresh.
REMEMBERED = 100_000
BATCH_CHARS = 500_000
SHORT_PIECE = 64
UNRANKED = np.int64(1 << 31)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base-64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Ranked merges as a sorted table: a pair of token ids gives the id of both joined."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
                       for token, rank in ranks.items() for cut in range(1, len(token))
                       if token[:cut] in ranks and token[cut:] in ranks)
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.joined = np.array([rank for _, rank in pairs] + [UNRANKED], np.int64)

    def apply(self, pieces: list[bytes]) -> pa.ListArray:
        """Token ids of every piece.

        Each round merges the lowest-ranked, then leftmost pair of every piece that
        still has one. Pieces that are tokens need no merges; long ones go one by one.
        """
        alone = {n: [self.ranks[piece]] if piece in self.ranks else _merge_long(piece, self.ranks)
                 for n, piece in enumerate(pieces)
                 if piece in self.ranks or len(piece) > SHORT_PIECE}
        short = [n for n in range(len(pieces)) if n not in alone]
        owner = np.repeat(np.array(short, np.int64), [len(pieces[n]) for n in short])
        ids = self.bytes[np.frombuffer(b"".join(pieces[n] for n in short), np.uint8)]
        done = [(np.repeat(np.array(list(alone), np.int64), [len(i) for i in alone.values()]),
                 np.array([i for found in alone.values() for i in found], np.int64))]
        while len(ids):
            keys = ids[:-1] << 32 | ids[1:]
            place = np.searchsorted(self.pairs, keys)
            known = (self.pairs[place] == keys) & (owner[:-1] == owner[1:])
            score = np.append(np.where(known, self.joined[place], UNRANKED), UNRANKED)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(score << 31 | np.arange(len(ids)), starts)
            merging = lowest >> 31 != UNRANKED
            at = lowest[merging] & (1 << 31) - 1
            ids[at] = score[at]
            active = np.repeat(merging, np.diff(np.append(starts, len(ids))))
            done.append((owner[~active], ids[~active]))
            active[at + 1] = False
            owner, ids = owner[active], ids[active]
        owners, tokens = map(np.concatenate, zip(*done))
        return _lists(np.bincount(owners, minlength=len(pieces)),
                      tokens[np.argsort(owners, kind="stable")])


def _lists(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Values cut into lists of the given sizes."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece, from a heap of its pairs, in n log n steps."""
    ends = list(range(1, len(piece) + 1))  # of the part that starts at each place; 0: merged away
    before = list(range(-1, len(piece) - 1))
    pairs: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < len(piece):
            end = ends[ends[start]]
            rank = ranks.get(piece[start:end])
            if rank is not None:
                heapq.heappush(pairs, (rank, start, end))

    for start in range(len(piece) - 1):
        offer(start)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not middle or middle == len(piece) or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < len(piece):
            before[end] = start
        offer(start)
        offer(before[start])
    ids, start = [], 0
    while start < len(piece):
        ids.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return ids


class _Numbers(dict):
    """Numbers its keys in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class _Remembered:
    """Token ids of distinct strings, found for all new ones of a batch at once."""

    def __init__(self, find):
        self.find = find
        self.numbers = _Numbers()
        self.ids = _lists(np.zeros(0, np.int64), np.zeros(0, np.int32))

    def lists(self, keys: list[str], sizes: list[int]) -> pa.ListArray:
        """Token ids of consecutive groups of keys, ``sizes`` keys each."""
        chosen = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        if len(self.numbers) > len(self.ids):
            new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.ids)))[::-1]
            self.ids = pa.concat_arrays([self.ids, self.find(new)])
        taken = self.ids.take(pa.array(chosen))
        ends = taken.offsets.to_numpy()[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]
        return _lists(np.diff(ends), taken.values)


class Encoder:
    """Encodes texts, remembering pieces and the chunks between single spaces."""

    def __init__(self, merges: Merges):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.merges = merges
        self._forget()

    def _forget(self) -> None:
        self.pieces = _Remembered(lambda new: self.merges.apply([p.encode() for p in new]))
        self.chunks = _Remembered(self._encode_chunks)

    def _encode_chunks(self, keys: list[str]) -> pa.ListArray:
        cut = [self.split(key[1:] if key[:1] == " " else " " + key) for key in keys]
        return self.pieces.lists([piece for pieces in cut for piece in pieces],
                                 [len(pieces) for pieces in cut])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        if len(self.chunks.numbers) > REMEMBERED:
            self._forget()
        keys, sizes = [], []
        for text in texts:
            # Unless spaces run together, each space begins a piece, so the chunks between
            # them can be encoded apart. A leading space marks a chunk that has none before it.
            chunks = [text] if RUN_OF_SPACE.search(text) else text.split(" ")
            chunks[0] = " " + chunks[0]
            keys += chunks
            sizes.append(len(chunks))
        return self.chunks.lists(keys, sizes)


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids (array of int) of a text column; null and empty texts have none.

    Strings that name special tokens are encoded as ordinary text. ``ranks`` must
    hold every single byte and is sent to the executors once.
    """
    shared = SparkSession.active().sparkContext.broadcast(Merges(ranks))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield _encode_batch(batch, encoder)
            pa.default_memory_pool().release_unused()

    return encoded(text)


def _encode_batch(batch: pa.Array, encoder: Encoder) -> pa.ListArray:
    """Token ids of a batch, about ``BATCH_CHARS`` characters at a time."""
    found, waiting, size = [_lists(np.zeros(0, np.int64), np.zeros(0, np.int32))], [], 0
    for place, value in enumerate(batch, 1):
        waiting.append(value.as_py() or "")
        size += len(waiting[-1])
        if size >= BATCH_CHARS or place == len(batch):
            found.append(encoder.encode(waiting))
            waiting, size = [], 0
    return pa.concat_arrays(found)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes of a column of token-id arrays; a null array gives empty bytes."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = [b""] * (max(shared.value.values(), default=-1) + 1)
        for token, rank in shared.value.items():
            pieces[rank] = token
        token_bytes = pa.array(pieces, pa.large_binary())
        for batch in batches:
            yield _decode_batch(batch, token_bytes)
            pa.default_memory_pool().release_unused()

    return decoded(ids)


def _decode_batch(batch: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Joined token bytes of each list."""
    # Taking every token's bytes in turn leaves each text's bytes side by side.
    joined = token_bytes.take(batch.flatten())
    ends = np.frombuffer(joined.buffers()[1], np.int64)
    sizes = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
    places = np.concatenate(([0], np.cumsum(sizes)))
    return pa.Array.from_buffers(pa.large_binary(), len(batch), [
        None, pa.py_buffer(ends[places].tobytes()), joined.buffers()[2]]).cast(pa.binary())
