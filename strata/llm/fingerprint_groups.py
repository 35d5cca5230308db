"""Group texts whose SimHash fingerprints differ in a few bits, with a hierarchical index in Gray order.

1. Every text becomes a 64-bit fingerprint, the majority of its shingles'
   hashes bit by bit.  Equal fingerprints go on as one.
2. Upper nodes of the index are bit patterns that fingerprints share under a
   mask.  Masks cover a third of the bits each: two fingerprints that differ in
   two bits at most agree on one of the thirds.  A node that holds too many
   fingerprints is split by the thirds of its remaining bits, until none does.
   Spark groups by node, so no task ever sees a large one.
3. Below that, a node's fingerprints are sorted by Gray rank, which puts those
   with many common bits side by side.  Each few neighbours form a lower node,
   which keeps the bits they share.  The search compares nodes first: it adds up
   differences in shared bits from the top down, and drops both groups at once
   when there are too many.
4. Links are grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.steps import join_small, saved
from strata.llm.words import portions, split_words
from strata.operators.joins import lookup_join

BITS = 64
# Most differing bits of linked fingerprints.
RADIUS = 2
# Most fingerprints of an upper node, and children of a lower one.  2**9 patterns fill the last upper nodes, whose masks leave 8 bits.
NODE = 512
FAN_OUT = 8
# Fingerprints searched together, which bounds a task's memory.
_CHUNK = 8 * NODE


def fingerprints(texts: list[str | None], size: int) -> np.ndarray:
    """SimHash of each text over shingles of ``size`` words, A to Z in lower case; repeated shingles count each time."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = split_words(text)
        if not words:
            continue
        joined = b" ".join(words).lower()
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        counts[i] = max(len(words) - size + 1, 1)
        slices = map(slice, starts[:counts[i]].tolist(), (ends[size - 1:] - 1).tolist() if len(words) >= size else [len(joined)])
        hashes.extend(map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(42)))
    found = np.zeros((len(texts), BITS), np.uint8)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1)
        first = np.cumsum(counts[some]) - counts[some]
        found[some] = 2 * np.add.reduceat(bits, first, axis=0, dtype=np.int32) > counts[some, None]
    return np.packbits(found, axis=1).view("<u8").reshape(-1)


def _fingerprint(text: Column, size: int) -> Column:
    @F.pandas_udf("bigint")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in portions(batches):
            yield pd.Series(fingerprints(texts.tolist(), size).view(np.int64))

    return sign(text)


def _thirds(mask: int) -> list[int]:
    """Masks that also cover the first, second or last third of the bits that ``mask`` leaves open."""
    open_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in part.tolist()) for part in np.array_split(open_bits, RADIUS + 1)]


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("bigint")


def _gray_rank(bits: Column) -> Column:
    """Place of a bit pattern in the Gray code, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _upper_nodes(found: DataFrame) -> DataFrame:
    """``fingerprint`` under every ``mask`` and ``pattern`` that it needs, with at most ``NODE`` to each pattern."""
    masks, leaves = [0], None
    open_ = found.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    while True:
        lower = F.create_map(*[c for m in masks for c in (_signed(m), F.array(*map(_signed, _thirds(m))))])
        nodes = (open_.select("fingerprint", F.explode(F.element_at(lower, F.col("mask"))).alias("mask"))
                 .withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        large = saved(nodes.groupBy("mask", "pattern").count().where(F.col("count") > NODE).select("mask", "pattern"), "large-nodes")
        if large.isEmpty():
            return nodes if leaves is None else leaves.unionByName(nodes)
        small = join_small(nodes, large, ["mask", "pattern"], "left_anti")
        leaves = small if leaves is None else leaves.unionByName(small)
        open_ = saved(join_small(nodes, large, ["mask", "pattern"], "left_semi").select("fingerprint", "mask"), "open-nodes")
        masks = [lower_mask for m in masks for lower_mask in _thirds(m)]


def close_pairs(codes: np.ndarray, node: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``codes`` that differ in ``radius`` bits at most and belong to the same ``node``.

    Codes of a node lie side by side, best in Gray order.
    """
    # From the codes up: shared bits, their mask, and where the children start.
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), None)]
    while len(node) and (node[1:] == node[:-1]).any():
        bits, mask, _ = levels[-1]
        start = np.flatnonzero(np.insert(node[1:] != node[:-1], 0, True))
        within = np.arange(len(node)) - np.repeat(start, np.diff(np.append(start, len(node))))
        first = np.flatnonzero(within % FAN_OUT == 0)
        low, high = np.bitwise_and.reduceat(bits, first), np.bitwise_or.reduceat(bits, first)
        shared = np.bitwise_and.reduceat(mask, first) & ~(low ^ high)
        levels.append((low & shared, shared, np.append(first, len(node))))
        node = node[first]
    one = other = np.arange(len(node))
    for (bits, mask, _), (_, _, first) in zip(levels[-2::-1], levels[:0:-1]):
        width = first[other + 1] - first[other]
        n = (first[one + 1] - first[one]) * width
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        width = np.repeat(width, n)
        one, other = np.repeat(first[one], n) + step // width, np.repeat(first[other], n) + step % width
        near = (one <= other) & (np.bitwise_count((bits[one] ^ bits[other]) & mask[one] & mask[other]) <= radius)
        one, other = one[near], other[near]
    return one[one < other], other[one < other]


def _connected(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest place that links lead to, for each of ``size`` places."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, one, root[other])
        np.minimum.at(root, other, root[one])
        root = root[root]
        if (root == before).all():
            return root


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect all close fingerprints of each node; rows come sorted by node."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        start = np.flatnonzero((rows[["mask", "pattern"]] != rows[["mask", "pattern"]].shift()).any(axis=1))
        # The last node may go on in the next batch.
        yield from _search(rows.iloc[:start[-1]], start) if len(start) else ()
        rest = rows.iloc[start[-1]:] if len(start) else None
    if rest is not None:
        yield from _search(rest, np.zeros(1, np.int64))


def _search(rows: pd.DataFrame, start: np.ndarray) -> Iterator[pd.DataFrame]:
    codes = rows["fingerprint"].to_numpy(np.int64)
    node = np.searchsorted(start, np.arange(len(codes)), "right")
    cuts = start[np.flatnonzero(np.diff(start // _CHUNK)) + 1]
    for part in np.split(np.arange(len(codes)), cuts[cuts < len(codes)]):
        own = codes[part]
        root = _connected(len(own), *close_pairs(own.view(np.uint64), node[part]))
        linked = root != np.arange(len(own))
        yield pd.DataFrame({"a": own[linked], "b": own[root[linked]]})


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    Documents are linked if their fingerprints differ in ``RADIUS`` bits at most;
    ``component_id`` is the smallest id that links lead to.  A text with fewer
    words than a shingle has one shingle, all its words.  A NULL or empty text
    has the fingerprint 0 and is linked like any other.  Repeated rows come back
    repeated, each with the same result.  A document with a NULL id has a
    fingerprint, but links nothing and has no component.  Other columns are
    ignored.
    """
    signed = saved(docs.select(F.col(doc_id).alias("doc_id"), _fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    found = saved(signed.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = (_upper_nodes(found).withColumn("rank", _gray_rank(F.col("fingerprint")))
             .repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "rank"))
    roots = components(nodes.select("mask", "pattern", "fingerprint").mapInPandas(_links, "a bigint, b bigint"))
    groups = found.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = saved(groups.join(smallest, "root").select(F.col("fingerprint").alias("of"), "component_id"), "fingerprint-groups")
    return (lookup_join(signed, by_fingerprint, "fingerprint", "of")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
