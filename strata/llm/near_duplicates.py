"""Group near-duplicate texts with SuperMinHash signatures.

1. Texts become sets of word shingles.  Texts with equal sets form a class and
   go on as one.
2. A SuperMinHash signature per text: each shingle draws correlated ranks (a
   random permutation, one slot after the other), so signatures vary less than
   with independent hashes, and a long text is done after a few draws.
3. Banding: two texts with the same values in one band share a bucket.
4. In each bucket a few pivots are compared with all others on their full
   sets, and links are grouped by union-find.  Texts that are already in one
   group need no comparison, so a bucket with thousands of near copies costs one
   comparison each.  Buckets stay open until every pair in them is either in
   one group or compared.
5. Texts that a bucket's first pivot doesn't settle are mostly just below the
   limit.  A sketch of each set, 1024 bits, rules pairs out before any set is
   read: sets differ in at least as many shingles as their sketches in bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.components import components
from strata.llm.steps import join_small, saved
from strata.llm.words import RangeHash, as_signed, mix, portions, split_words, window_starts, word_codes

# 25 bands of 5 values: two texts that share 80 % of their shingles miss each other 1 time in 20,000,
# two that share 85 % 1 time in 2 million.
BANDS, BAND_ROWS = 25, 5
SLOTS = BANDS * BAND_ROWS
# 64-bit numbers in the sketch of a set.
SKETCH = 16
# Shingles that draw their ranks together.
_CHUNK = 1 << 16

_SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("sketch", T.ArrayType(T.LongType()))])


def shingle_sets(texts: list[str | None], size: int, lowercase: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of each text in one array, and where each text starts.

    A text with fewer than ``size`` words has one shingle, all its words.
    """
    lists = [split_words(t) for t in texts]
    if lowercase:  # bytes.lower changes A to Z only
        lists = [[w.lower() for w in words] for words in lists]
    codes, starts = word_codes(lists)
    first = window_starts(starts, size)
    lengths = np.diff(starts)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    shingles = RangeHash(codes).of(np.concatenate([first, starts[short]]), np.concatenate([first + size, starts[short + 1]]))
    text = np.concatenate([np.searchsorted(starts, first, "right") - 1, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def super_minhash(shingles: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Signatures (texts x slots) of shingles that belong to texts 0 to ``n_texts - 1``.

    In round j every shingle of an open text draws slot j of its own random
    permutation of the slots and offers it the value j plus a fraction.  A text
    is closed once all its slots hold less than the next round could offer.
    """
    least = np.full((n_texts, SLOTS), 0xFFFFFFFF, np.uint32)
    flat = least.reshape(-1)
    steps = np.arange(SLOTS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for lo in range(0, len(shingles), _CHUNK):
        seeds, owner = shingles[lo:lo + _CHUNK], text[lo:lo + _CHUNK]
        slots = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(seeds), 1))
        rows = np.arange(len(seeds))
        for j in range(SLOTS):
            drawn = mix(seeds[rows] + steps[j])
            other = j + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - j) >> np.uint64(32)).astype(np.int64)
            slot = slots[rows, other]
            slots[rows, other] = slots[rows, j]
            value = np.uint32(j << 24) | (drawn >> np.uint64(40)).astype(np.uint32)
            np.minimum.at(flat, owner[rows] * SLOTS + slot, value)
            first, last = owner[0], owner[-1] + 1
            open_ = least[first:last].max(axis=1) >= np.uint32((j + 1) << 24)
            rows = rows[open_[owner[rows] - first]]
            if not len(rows):
                break
    return least


def sketches(shingles: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Bit sketches (texts x SKETCH): each shingle flips one bit of its text's sketch."""
    bits = np.zeros(n_texts * SKETCH, np.uint64)
    place = mix(shingles + np.uint64(3)) % np.uint64(64 * SKETCH)
    np.bitwise_xor.at(bits, text * SKETCH + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return bits.reshape(n_texts, SKETCH)


def _signature(text: Column, size: int, lowercase: bool) -> Column:
    """Number of shingles, a 128-bit key of the set, the hash of each band, and the sketch."""
    @F.pandas_udf(_SIGNATURE)
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in portions(batches):
            shingles, starts = shingle_sets(texts.tolist(), size, lowercase)
            counts = np.diff(starts)
            owner = np.repeat(np.arange(len(texts)), counts)
            bands = super_minhash(shingles, owner, len(texts)).reshape(len(texts), BANDS, BAND_ROWS).astype(np.uint64)
            hashes = reduce(lambda h, row: mix(h * np.uint64(31) + row), np.moveaxis(bands, 2, 0), np.arange(BANDS, dtype=np.uint64))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(salt)))]) for salt in (1, 2)]
            keys = np.column_stack([s[starts[1:]] - s[starts[:-1]] for s in sums])
            yield pd.DataFrame({
                "n_shingles": counts,
                "key": [k.tobytes() if n else None for k, n in zip(keys, counts)],
                "bands": [as_signed(h) if n else None for h, n in zip(hashes, counts)],
                "sketch": [as_signed(b) if n else None for b, n in zip(sketches(shingles, owner, len(texts)), counts)]})

    return sign(text)


def _shingles(text: Column, size: int, lowercase: bool) -> Column:
    """The packed, sorted shingle codes of a text."""
    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in portions(batches):
            shingles, starts = shingle_sets(texts.tolist(), size, lowercase)
            yield pd.Series([shingles[a:b].tobytes() for a, b in zip(starts, starts[1:])], dtype=object)

    return pack(text)


def _similar(one: Column, other: Column, percent: int) -> Column:
    @F.pandas_udf("boolean")
    def similar(ones: pd.Series, others: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(ones, others):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(found, dtype=bool)

    return similar(one, other)


def _near_sketches(one: Column, other: Column, both_n: Column, percent: int) -> Column:
    """False only if two sets, with ``both_n`` shingles counted one by one, differ in too many of them to be linked."""
    differ = reduce(add, [F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(SKETCH)])
    return (100 + percent) * differ <= (100 - percent) * both_n


def _links(classes: DataFrame, docs: DataFrame, size: int, lowercase: bool, percent: int) -> DataFrame | None:
    """``node`` and ``root`` of every class that is linked with another; None if there are no links."""
    buckets = classes.select("key", "n_shingles", F.posexplode("bands").alias("band", "value")).select(
        "key", "n_shingles", F.xxhash64("band", "value").alias("bucket"))
    shared = saved(buckets.groupBy("bucket").count().where("count > 1").select("bucket"), "near-duplicate-buckets")
    open_ = saved(join_small(buckets, shared, "bucket"), "near-duplicate-buckets")
    roots, n_pivots = None, 1
    while True:
        members = open_.withColumn("root", F.col("key")) if roots is None else (
            join_small(open_, roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
        members = saved(members, "near-duplicate-members")
        apart = members.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("bucket")
        apart = saved(apart, "near-duplicate-buckets")
        if apart.isEmpty():
            return roots
        members = join_small(members, apart, "bucket")
        # Spark keeps only the first rows of each bucket before it moves any.
        pivots = saved(members.withColumn("n", F.row_number().over(Window.partitionBy("bucket").orderBy("key")))
                       .where(F.col("n") <= n_pivots).drop("n"), "near-duplicate-pivots")
        p = pivots.select("bucket", *[F.col(c).alias(f"p_{c}") for c in pivots.columns if c != "bucket"]).withColumnRenamed("p_key", "p")
        fits = (100 * F.least("n_shingles", "p_n_shingles") >= percent * F.greatest("n_shingles", "p_n_shingles")) & (F.col("root") != F.col("p_root"))
        if "sketch" in members.columns:
            fits &= _near_sketches(F.col("sketch"), F.col("p_sketch"), F.col("n_shingles") + F.col("p_n_shingles"), percent)
        pairs = saved(join_small(members, p, "bucket").where(fits)
                      .select(F.least("key", "p").alias("a"), F.greatest("key", "p").alias("b")).distinct(), "near-duplicate-pairs")
        needed = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
        needed = saved(classes.select("key", "first.*").join(needed, "key"), "near-duplicate-needed")
        sets = saved(join_small(docs, needed, ["doc_id", "version"])
                     .select("key", _shingles(F.col("text"), size, lowercase).alias("set")), "near-duplicate-sets")
        compared = (pairs.join(sets.select(F.col("key").alias("b"), F.col("set").alias("b_set")), "b")
                    .join(sets.select(F.col("key").alias("a"), F.col("set").alias("a_set")), "a")
                    .where(_similar(F.col("a_set"), F.col("b_set"), percent)).select("a", "b"))
        if roots is not None:
            compared = compared.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = saved(components(compared), "near-duplicate-groups")
        open_ = members.drop("root", "sketch").join(pivots.select("bucket", "key"), ["bucket", "key"], "left_anti")
        open_ = saved(open_.join(classes.select("key", "sketch"), "key"), "near-duplicate-buckets")
        n_pivots *= 8


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, percent: int = 80, lowercase: bool = True) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of shingles share ``percent`` % of their
    union; ``component_id`` is the smallest id that links lead to.  A text with
    fewer words than a shingle has one shingle, all its words.  A NULL or empty
    text has none and is linked with nothing.  ``kept`` marks the first document
    of each group.  Repeated rows come back repeated, each with the same result.
    A document with a NULL id is never linked: its ``component_id`` is NULL and
    it is kept.  Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    signed = saved(docs.select("doc_id", "version", _signature(F.col("text"), shingle_words, lowercase).alias("s")).select("doc_id", "version", "s.*"),
                   "near-duplicate-signatures")
    classes = saved(signed.where("key IS NOT NULL AND doc_id IS NOT NULL").groupBy("key")
                    .agg(F.min(F.struct("doc_id", "version")).alias("first"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]),
                    "near-duplicate-classes")
    roots = _links(classes, docs, shingle_words, lowercase, percent)
    ids = classes.select("key", F.col("first.doc_id").alias("first_id"))
    if roots is not None:
        groups = ids.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
        smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
        ids = groups.join(smallest, "root").select("key", "component_id")
    else:
        ids = ids.withColumnRenamed("first_id", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (join_small(signed.drop("bands", "sketch"), saved(ids, "near-duplicate-groups"), "key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
