"""Groups of documents whose SimHash fingerprints lie a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.sources.tables import materialize

HASH_SEED = 42
ALL_PAIRS_UP_TO = 2048  # members of a list that are compared pair by pair


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, in lower case (A-Z only), repeats included.

    A bit is set if more than half of the shingles' XXH64 values have it. Texts shorter than a
    shingle have their whole word sequence as the only one; a text without words gives 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.r_[0, ends[:-1]]
    n = max(1, len(found) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65_536):
        octets = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` members' component under the links (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, root[i], low)
        np.minimum.at(after, root[j], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _link_list(prints: np.ndarray, positions: tuple[int, ...], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one list which lie at most ``max_bits`` apart.

    The members agree in the bytes at ``positions``. In a short list pairs are compared; of
    those, the ones whose first shared bytes are others belong to another list. In a long
    list, two members are within an even ``max_bits`` exactly if a point lies within half of
    it from both, so members that reach the same point are linked, and the work grows with
    the list and not with its square.
    """
    n, first, second = len(prints), [], []
    if n <= ALL_PAIRS_UP_TO or max_bits % 2:
        for at in range(0, n, 512):
            apart = prints[at : at + 512, None] ^ prints[None, :]
            i, j = np.nonzero(np.bitwise_count(apart) <= max_bits)
            i, j = i[i + at < j], j[i + at < j]
            shared = apart[i, j].copy().view(np.uint8).reshape(-1, 8) == 0
            # Tally the shared bytes up to each position: the list's own must be the first ones.
            tally = shared.cumsum(axis=1)
            own = shared[:, positions].all(axis=1) & (tally[:, positions[-1]] == len(positions)) if len(i) else shared[:, 0]
            first.append(i[own] + at)
            second.append(j[own])
    else:
        free = [8 * p + b for p in range(8) if p not in positions for b in range(8)]
        masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(free, r)]
        masks, parts = np.array(masks, dtype=np.uint64), -(-n * len(masks) // 4_000_000)
        for part in range(parts):
            points, owners = [], []
            for at in range(0, n, 4096):
                reach = prints[at : at + 4096, None] ^ masks[None, :]
                mixed = (reach * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
                i, j = np.nonzero(mixed % np.uint64(parts) == part)
                points.append(reach[i, j])
                owners.append(i + at)
            points, owners = np.concatenate(points), np.concatenate(owners)
            order = np.argsort(points, kind="stable")
            points, owners = points[order], owners[order]
            same = points[1:] == points[:-1]
            first.append(owners[:-1][same])
            second.append(owners[1:][same])
            root = _roots(n, np.concatenate(first), np.concatenate(second))
            first, second = [np.flatnonzero(root != np.arange(n))], [root[root != np.arange(n)]]
    root = _roots(n, np.concatenate(first), np.concatenate(second))
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``f`` at most ``max_bits`` apart.

    An inverted index by the bytes at given positions. Two such fingerprints share at least
    8 - ``max_bits`` of their 8 bytes, so the index has a list for each choice of that many
    positions and their bytes: who meets in a list has reached the guaranteed count. (A list
    for a single byte would hold a 256th of all fingerprints, and nearly all pairs.)
    """
    choices = list(combinations(range(8), 8 - max_bits))
    masks = np.array([sum(255 << 8 * p for p in c) for c in choices], dtype=np.uint64).view(np.int64).tolist()
    listed = prints.select("f", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("choice", "mask"))
    listed = listed.select("choice", F.col("f").bitwiseAND(F.col("mask")).alias("shared"), "f")
    listed = listed.repartition("choice", "shared").sortWithinPartitions("choice", "shared")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in _with_end(batches):
            if batch is not None:
                new = [batch.column(c).to_numpy() for c in range(3)]
                held = [np.concatenate(pair) for pair in zip(held, new)]
            choice, shared, f = held
            starts = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])][: len(f)])
            ends = np.r_[starts[1:], len(f)] if len(starts) else starts
            if batch is not None:  # the last list may go on in the next batch
                last = starts[-1] if len(starts) else 0
                held = [c[last:] for c in held]
                starts, ends = starts[:-1], ends[:-1]
            several = ends - starts > 1
            found = [
                _link_list(f[a:b].view(np.uint64), choices[choice[a]], max_bits)
                for a, b in zip(starts[several], ends[several])
            ]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return listed.mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def group_near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` (0 to 7) bits;
    ``component_id`` is the smallest key that links reach, the document's own included.
    Missing texts count as empty, and all texts without words are linked. Rows that repeat a
    key stay and are grouped by their own text; a missing key is never the smallest one if
    there is another. An empty table gives an empty result.

    Equal fingerprints are merged before the search, so exact copies cost nothing there.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "f"])

    keyed = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    docs = materialize(keyed.mapInArrow(prints, f"key {dict(df.dtypes)[key]}, f long"), "fingerprints")
    near = connected_components(fingerprint_links(docs.select("f").distinct(), max_bits))
    docs = docs.join(near, F.col("f") == F.col("node"), "left").select(
        "key", "f", F.coalesce("component", "f").alias("component")
    )
    smallest = docs.groupBy(F.col("component").alias("c")).agg(F.min("key").alias("component_id"))
    grouped = docs.join(smallest, F.col("component") == F.col("c"))
    return grouped.select(F.col("key").alias(key), F.col("f").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The first row by ``key`` of each group of near duplicates in ``df``.

    Rows are told apart by a number that they are stored with, so different texts under one key all
    stay, and copies without a key go like others. A missing key comes last.
    """
    number = F.monotonically_increasing_id().alias("number")
    rows = materialize(df.select(F.struct("*").alias("row"), number), "documents")
    id_ = F.col("row").getField(key)
    place = F.struct(id_.isNull().alias("last"), id_.alias("key"), "number").alias("place")
    placed = rows.select(place, F.col("row").getField(text).alias("text"))
    groups = group_near_duplicates(placed, "place", "text", shingle_words, max_bits)
    first = groups.filter(F.col("place.number") == F.col("component_id.number")).select("place.number")
    return rows.join(first, "number", "left_semi").select("row.*")
