"""Find benchmark items in a corpus by SimHash fingerprints of item-sized windows.

1. A window is placed in a text wherever five words in a row also occur in an
   item, so that it lines up with the item and has its size.  Texts without
   such words can't be similar to any item.
2. Windows and items get a 64-bit SimHash: each bit is the majority vote of
   their words' hashes, so a few changed words flip a few bits.
3. Fingerprints are cut into one block more than ``RADIUS``.  Two that differ in
   at most so many bits agree in one block at least, so joining on single blocks
   finds all pairs within that radius.
4. The pairs are verified exactly, on shingles of five words weighted by how
   often they occur.

Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.steps import join_small, saved

SHINGLE = 5
# Of passages with a similarity of 0.8, one in 5,000 differs from its item in more bits.
RADIUS = 18
# Bit positions at which the blocks of a fingerprint start, and the end.
CUTS = [round(64 * k / (RADIUS + 1)) for k in range(RADIUS + 2)]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingle_hash(words: Column, at: Column) -> Column:
    return F.xxhash64(*[words[at + k] for k in range(SHINGLE)])


def _each_shingle(df: DataFrame, words: str = "words", at: str = "at") -> DataFrame:
    """One row per shingle of column ``words``, with its place and hash; fewer words than a shingle give none."""
    return (df.where(F.size(words) >= SHINGLE).withColumn(at, F.explode(F.sequence(F.lit(0), F.size(words) - SHINGLE)))
            .withColumn("shingle", _shingle_hash(F.col(words), F.col(at))))


def simhash(words: Column) -> Column:
    """64-bit SimHash of an array of words."""
    def bit(hashes: Column, b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    votes = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: bit(F.transform(words, lambda w: F.xxhash64(w)), b))
    return F.aggregate(votes, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _blocks(fingerprint: str) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(k).alias("no"), F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("bits"))
        for k, (lo, hi) in enumerate(zip(CUTS, CUTS[1:]))])).alias("block")


def benchmark_matches(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``.

    A passage matches if the weighted shingles that it shares with the item make
    up ``similarity`` of all shingles of both; upper and lower case are the same.
    One row comes back per document and item, with the most similar passage.
    NULL or empty texts, items with fewer than five words and rows with a NULL id
    match nothing.  Repeated rows count once.  Other columns are ignored.
    """
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), _words(F.col(text)).alias("words"))
    items = saved(items.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item_id"), _words(F.col(item_text)).alias("item_words"))
                  .where(F.size("item_words") >= SHINGLE).distinct()
                  .withColumn("n_words", F.size("item_words")).withColumn("item_hash", simhash(F.col("item_words"))), "benchmark-items")

    anchors = saved(_each_shingle(items, "item_words", "item_at").select("shingle", "item_id", "item_at", "n_words").distinct(), "benchmark-shingles")
    place = ["doc_id", "version", "first_word", "n_words", "item_id"]
    # Words stay behind: a text has about as many shingles as words, so moving its words with each would take their square.
    places = saved(join_small(_each_shingle(docs).select("doc_id", "version", "at", "shingle"), anchors, "shingle")
                   .withColumn("first_word", F.greatest(F.col("at") - F.col("item_at"), F.lit(0))).select(*place).distinct(), "benchmark-places")
    windows = join_small(docs, places, ["doc_id", "version"]).select(*place, F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("window"))
    windows = saved(windows.withColumn("hash", simhash(F.col("window"))), "benchmark-windows")

    near = F.bit_count(F.col("hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS
    # A window is only compared with items that it shares words with.
    indexed = saved(items.select("item_id", "n_words", "item_hash", "item_words", _blocks("item_hash")), "benchmark-index")
    pairs = (join_small(windows.select("*", _blocks("hash")), indexed, ["item_id", "n_words", "block"]).where(near)
             .select(*place, "window", "item_words").dropDuplicates(place))
    pairs = saved(pairs, "benchmark-pairs")

    def weights(words: str, mine: int, its: int) -> DataFrame:
        return _each_shingle(pairs, words).select(*place, "shingle", F.lit(mine).alias("mine"), F.lit(its).alias("its"))

    shared = (weights("window", 1, 0).unionByName(weights("item_words", 0, 1))
              .groupBy(*place, "shingle").agg(F.sum("mine").alias("mine"), F.sum("its").alias("its"))
              .groupBy(*place).agg((F.sum(F.least("mine", "its")) / F.sum(F.greatest("mine", "its"))).alias("similarity")))
    return (shared.where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("first_word"), "n_words")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best")["col2"]).alias("first_word"), "best.n_words", "best.similarity"))
