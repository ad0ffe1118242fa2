"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split into pre-tokens, and each is looked up in two tiers.  A minimal perfect
hash gives the ids of those that are in the vocabulary as a whole.  The others start as single
bytes in a linked list; a heap yields the neighbours with the lowest rank, which are
merged until no neighbours form a token.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before merging: contractions, words, numbers, signs, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
_AT_ONCE = 1 << 18  # characters, pre-tokens or token ids of a text handled at once
_TEXTS_AT_ONCE = 500  # texts whose ids or bytes are held in memory before they are passed on
_REMEMBERED = 1 << 17  # pre-tokens whose ids a task keeps


def pre_tokens(text: str, split: regex.Pattern) -> Iterator[list[str]]:
    """The pre-tokens of a text; those of a long text come in parts."""
    if len(text) <= _AT_ONCE:
        yield split.findall(text)
        return
    found = split.finditer(text)
    while pieces := [m[0] for m in islice(found, _AT_ONCE)]:
        yield pieces


class PerfectHash:
    """Gives each of n byte strings a place of its own from 0 to n - 1.

    Keys are hashed into buckets.  From the largest bucket on, each gets the first shift
    that moves its keys to free places; buckets of one key then take the places left over.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        hashes = self._hashes(keys)
        self.shifts = np.zeros(max(1, self.size // 3), np.int64)
        bucket = (hashes % np.uint64(len(self.shifts))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if self.size else []
        free = np.ones(self.size, bool)
        for group in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
            shift = 1
            while True:
                places = self._places(hashes[group][:, None], np.arange(shift, shift + 64))
                fits = free[places].all(axis=0) & (np.diff(np.sort(places, axis=0), axis=0) > 0).all(axis=0)
                if fits.any():
                    break
                shift += 64
            first = int(fits.argmax())
            self.shifts[bucket[group[0]]] = shift + first
            free[places[:, first]] = False
        alone = [g[0] for g in groups if len(g) == 1]
        self.shifts[bucket[alone]] = -1 - np.flatnonzero(free)

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(xxhash.xxh64_digest, keys)), ">u8").astype(np.uint64)

    def _places(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def places(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key; for other strings, the place of some key."""
        hashes = self._hashes(keys)
        shift = self.shifts[(hashes % np.uint64(len(self.shifts))).astype(np.int64)]
        return np.where(shift < 0, -1 - shift, self._places(hashes, shift))


class Vocabulary:
    """Tokens by rank, with the lookups that encoding and decoding need."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        keys = list(ranks)
        self.hash = PerfectHash(keys)
        self.at = [(b"", 0)] * len(keys)  # the token of each place, and its id
        for place, entry in zip(self.hash.places(keys).tolist(), ranks.items(), strict=True):
            self.at[place] = entry

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each pre-token."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        found = map(self.at.__getitem__, self.hash.places(data).tolist())
        return [[rank] if token == d else self.merge(d) for d, (token, rank) in zip(data, found, strict=True)]

    def merge(self, data: bytes) -> list[int]:
        """The ids of bytes after merging neighbours, lowest rank first and leftmost among equals."""
        size, rank = len(data), self.ranks.get
        end = list(range(1, size + 1))  # a part starts at i and ends at end[i], where the next one starts
        before = list(range(-1, size))
        found = [(r, i, i + 2) for i in range(size - 1) if (r := rank(data[i:i + 2])) is not None]
        heapq.heapify(found)
        while found:
            _, i, stop = heapq.heappop(found)
            middle = end[i]
            if not middle or middle == size or end[middle] != stop:  # a neighbour was merged meanwhile
                continue
            end[i], end[middle], before[stop] = stop, 0, i
            if stop < size and (r := rank(data[i:end[stop]])) is not None:
                heapq.heappush(found, (r, i, end[stop]))
            if i and (r := rank(data[before[i]:stop])) is not None:
                heapq.heappush(found, (r, before[i], stop))
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[data[i:end[i]]])
            i = end[i]
        return ids


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file: in each line, a token in base64 and its rank.

    The path may be local to the driver or one that Spark can read.
    """
    if "://" in path:
        lines = [r["value"] for r in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    return Vocabulary({base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())})


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; NULL and empty texts have none.

    Special tokens are not used; their strings are ordinary text.  A column of the name
    ``ids_col`` is replaced; all other columns, and repeated rows, stay as they are.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, split = {}, regex.compile(PRE_TOKEN)
        for part in (batch.slice(start, _TEXTS_AT_ONCE) for batch in texts for start in range(0, len(batch), _TEXTS_AT_ONCE)):
            ids, ends = [np.zeros(0, np.int32)], [0]
            for text in part:
                count = ends[-1]
                for pieces in pre_tokens(text.as_py() or "", split):
                    if len(known) > _REMEMBERED:
                        known.clear()
                    new = [p for p in set(pieces) if p not in known]
                    known.update(zip(new, vocabulary.encode(new), strict=True))
                    ids.append(np.fromiter(chain.from_iterable(map(known.__getitem__, pieces)), np.int32))
                    count += len(ids[-1])
                ends.append(count)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; NULL or no ids give no bytes.

    Ids that aren't in the vocabulary are an error.  A column of the name ``bytes_col`` is replaced.
    """
    tokens = [vocabulary.token.get(rank, b"") for rank in range(max(vocabulary.token, default=-1) + 1)]
    lengths, joined = np.array([len(t) for t in tokens], np.int64), np.frombuffer(b"".join(tokens), np.uint8)
    starts = np.cumsum(lengths) - lengths

    def bytes_of(ids: np.ndarray) -> bytes:
        size = lengths[ids]
        if not size.all():
            raise ValueError("a token id is not in the vocabulary")
        shift = starts[ids] - (np.cumsum(size) - size)  # from a byte's place in the text to its place in ``joined``
        return joined[np.repeat(shift, size) + np.arange(size.sum())].tobytes()

    @F.arrow_udf("binary")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            ids, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            rows = list(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
            for first in range(0, len(rows), _TEXTS_AT_ONCE):
                yield pa.array([b"".join(bytes_of(ids[k:min(k + _AT_ONCE, end)]) for k in range(start, end, _AT_ONCE))
                                for start, end in rows[first:first + _TEXTS_AT_ONCE]], pa.binary())

    return docs.withColumn(bytes_col, decode(F.col(ids_col)))
