"""Near duplicates by the Hamming distance of SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of its shingles' hashes, so
similar documents differ in few bits.  To find all pairs within a few bits, the
fingerprints form binary tries that are joined with themselves: pairs of nodes are
followed down together, differing bits are added up, and a pair is given up as soon as
it exceeds the allowed distance.

The top of the tries is spread over the cluster.  With at most ``d`` differing bits, two
fingerprints cut into ``d + 2`` blocks agree in at least two blocks.  So there is one
trie for each choice of two blocks, with the bits of these blocks at its top.  Tasks get
whole subtrees below those top bits, where node pairs start without any difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.kept_rows import first_of_group, keep_rows, text_keys
from vitrine.llm.sorted_rows import whole_groups
from vitrine.session import materialize

BITS = 64
SEED = 42
_PIECE = 1 << 20  # bytes of text, links and node pairs handled at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased and words end at ASCII white space.  Shingles are runs of
    ``shingle`` words, repeats included; a shorter text is one shingle.  Without words
    (NULL, empty or blank text) the fingerprint is 0.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    ones, total, carried, start = np.zeros(BITS, np.int64), 0, [], 0
    while start < len(data):
        end = start + _PIECE
        while end < len(data) and not data[end:end + 1].isspace():  # don't cut a word
            end += 1
        words = carried + data[start:end].split()
        start = end
        if len(words) < shingle:
            carried = words
            continue
        carried = words[len(words) - shingle + 1:]
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
        ones += _bit_counts([xxhash.xxh64_digest(run, SEED) for run in runs])
        total += len(words) - shingle + 1
    if not total and carried:
        ones, total = _bit_counts([xxhash.xxh64_digest(b" ".join(carried), SEED)]), 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


_BITS_OF_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _bit_counts(digests: list[bytes]) -> np.ndarray:
    """How often each of the 64 bits is set, highest first: counts each byte's values, then their bits."""
    values = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    return (np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTES).ravel()


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, keys: dict[str, Column] | None = None) -> DataFrame:
    """``id``, any further whole-number ``keys``, and the fingerprint of each row's whole text, as a signed long in ``bits``."""
    keys = keys or {}
    names = ["id", *keys]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield batch[names].assign(bits=found)

    return docs.select(F.col(id_col).cast("long").alias("id"), *(key.alias(name) for name, key in keys.items()), F.col(text_col).alias("text")).mapInPandas(
        run, ", ".join(f"{name} long" for name in (*names, "bits")))


def _tries(bits: Column, distance: int) -> tuple[Column, int]:
    """The fingerprint as each trie orders its bits, and how many top bits all tries have at least."""
    edges = np.linspace(0, BITS, distance + 3).astype(int).tolist()
    blocks = list(zip(edges, edges[1:], strict=False))
    orders = []
    for top in combinations(range(len(blocks)), 2):
        value, width = F.lit(0).cast("long"), 0
        for k in [*top, *(k for k in range(len(blocks)) if k not in top)]:
            low, high = blocks[k]
            part = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long"))
            value, width = F.shiftleft(value, high - low).bitwiseOR(part), width + high - low
        depth = sum(blocks[k][1] - blocks[k][0] for k in top)
        orders.append(F.struct(F.lit(len(orders)).alias("trie"), value.alias("path"),
                               F.shiftrightunsigned(value, BITS - depth).alias("top")))
    return F.array(*orders), min(blocks[a][1] - blocks[a][0] + blocks[b][1] - blocks[b][0]
                                 for a, b in combinations(range(len(blocks)), 2))


def near_links(prints: DataFrame, distance: int = 3, subtree_rows: int = 50_000) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits (``a``, ``b``: ids).

    ``prints`` has different fingerprints in ``bits``, each with an ``id``.  Every pair
    within the distance is connected, directly or through other such pairs; each subtree
    returns only as many links as that takes, so dense groups don't return all their pairs.

    Subtrees of over ``subtree_rows`` fingerprints are dealt in parts of about that size,
    and each pair of parts goes to a task of its own.
    """
    orders, depth = _tries(F.col("bits"), distance)
    paths = prints.select("id", F.explode(orders).alias("t")).select("id", "t.*")
    large = (paths.groupBy("trie", "top").count().filter(F.col("count") > subtree_rows)
             .select("trie", "top", F.ceil(F.col("count") / subtree_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("path"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != F.col("part"))
    pairs = F.transform(others, lambda k: F.least("part", k) * F.col("parts") + F.greatest("part", k))
    dealt = (paths.join(large, ["trie", "top"], "left").withColumn("part", part)
             .withColumn("task", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.lit(0)))))
             .select("trie", "top", "task", "path", "id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["trie", "top", "task"]):
            path = rows["path"].to_numpy().view(np.uint64)
            fresh = (rows[["trie", "top", "task"]].diff().fillna(1) != 0).any(axis=1).to_numpy()
            low = np.flatnonzero(fresh)
            root = join_tries(path, low, np.append(low[1:], len(path)), depth, distance)
            node = np.flatnonzero(root != np.arange(len(root)))
            ids = rows["id"].to_numpy()
            yield pd.DataFrame({"a": ids[node], "b": ids[root[node]]})

    return (dealt.repartition("trie", "top", "task").sortWithinPartitions("trie", "top", "task", "path")
            .mapInPandas(run, "a long, b long"))


def join_tries(path: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, distance: int) -> np.ndarray:
    """Join each trie with itself; gives every leaf the first leaf it is connected with.

    ``path`` holds the sorted bit strings of all tries, one after the other; trie ``i``
    is ``path[low[i]:high[i]]``, and its strings agree in their first ``depth`` bits.  A
    node is a range of the sorted strings.
    """
    root = np.arange(len(path))
    ones: dict[int, np.ndarray] = {}
    stack = [(depth, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        level, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(path[x] ^ path[y]) <= distance
        _connect(root, x[near], y[near])
        pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > _PIECE:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        if level == BITS:  # equal strings
            _connect(root, *_all_in_first(pairs))
            continue
        if level not in ones:
            bit = (path >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
        a, a_end, b, b_end, differing = pairs
        a_mid, b_mid = a_end - (ones[level][a_end] - ones[level][a]), b_end - (ones[level][b_end] - ones[level][b])
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differing]), np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~same]], axis=1)
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        kept &= (children[0] != children[2]) | (children[1] - children[0] > 1)  # a leaf with itself
        stack.append((level + 1, children[:, kept]))
    return root


def _all_in_first(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every leaf of the node pairs to the first leaf of their first node."""
    first = np.concatenate([np.full(e - s, a) for a, _, s, e, _ in pairs.T] + [np.full(e - a, a) for a, e, *_ in pairs.T])
    leaf = np.concatenate([np.arange(s, e) for _, _, s, e, _ in pairs.T] + [np.arange(a, e) for a, e, *_ in pairs.T])
    return leaf, first


def _connect(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Merge the groups of each x and y; ``root`` keeps naming each group's first leaf."""
    while len(x):
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``distance`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group.

    NULL, empty and blank texts have fingerprint 0 and are linked like any others.
    Repeated rows get the same answer.  Rows with a NULL id are fingerprinted and
    grouped, but don't name a group unless all rows with their fingerprint have none.
    Other columns are ignored.  An empty table gives an empty result.
    """
    prints = materialize(add_fingerprints(docs, id_col, text_col, shingle), "fingerprints")  # read several times below
    different = prints.groupBy("bits").agg(F.min("id").alias("id"))
    groups = connected_components(near_links(different.filter("id is not null"), distance))
    named = (different.join(groups, different["id"] == groups["node"], "left")
             .select("bits", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents with one row of each group of near duplicates: one with the smallest id.

    Groups go by fingerprints alone, so rows without an id, or with that of another row, are
    treated like all others; a row without an id stays only if none of its group has one.
    """
    prints = materialize(add_fingerprints(docs, id_col, text_col, shingle, text_keys(F.col(text_col))), "fingerprints")
    groups = connected_components(near_links(prints.select("bits", F.col("bits").alias("id")).distinct(), distance))
    group = F.coalesce("component", "bits").alias("group")
    kept = prints.join(groups, prints["bits"] == groups["node"], "left").groupBy(group).agg(first_of_group().alias("first")).select("first.*")
    return keep_rows(docs, kept, id_col, text_col)
