"""Delete runs of lines that occurred before, found by winnowing over line hashes.

1. A run counts from ``MIN_WORDS`` words, so that one long line is a run by
   itself, or from three lines.  Shorter repetitions happen by chance and stay.
2. The smallest line hash of a run is its fingerprint.  Any two equal runs have
   an equal fingerprint, so looking at fingerprints alone misses none.
3. Spark groups fingerprints by value.  One that occurs in one place only rules
   out all runs around it.
4. Around the repeated ones, matches are extended both ways: every run that
   holds the fingerprint is compared with its first occurrence, and longer
   repetitions appear as overlapping runs.
5. The lines of later occurrences are deleted.

Everything is built-in column functions; text itself never moves before the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.steps import join_small, saved

RUN = 3
MIN_WORDS = 20
# A word; where a script has no spaces between words, a character counts as one.
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[^\x20\x09-\x0D\p{IsHan}\p{IsHiragana}\p{IsKatakana}]++"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _lengths(words: list[Column]) -> Column:
    """Lengths of the runs to look at from a line on, by the words of the next lines (NULL after the last).

    A run is left out if shorter ones cover all its lines.
    """
    long = [n >= MIN_WORDS for n in words]
    pairs = [a + b >= MIN_WORDS for a, b in zip(words, words[1:])]
    return F.array_compact(F.array(
        F.when(long[0], 1), F.when(pairs[0] & ~(long[0] & long[1]), 2), F.when(words[2].isNotNull() & ~(pairs[0] & pairs[1]), 3)))


def _numbered(text: Column) -> Column:
    """Number, hash and count of words of every line that isn't blank."""
    return F.filter(F.transform(_lines(text), lambda line, i: F.struct(
        i.alias("no"), F.when(line.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(line)).alias("hash"),
        F.regexp_count(line, F.lit(_WORD)).alias("words"))), lambda x: x["hash"].isNotNull())


def _runs(docs: DataFrame) -> DataFrame:
    """Every run of ``lines``: its place, line numbers, content and fingerprint."""
    hashes = F.transform("run", lambda x: x["hash"])
    return (docs.where(F.size("lines") > 0)
            .select("doc_id", "version", "lines", F.explode(F.sequence(F.lit(0), F.size("lines") - 1)).alias("i"))
            .select("doc_id", "version", "i", F.slice("lines", F.col("i") + 1, F.lit(RUN)).alias("next"))
            .select("doc_id", "version", "i", "next", F.explode(_lengths([F.get("next", F.lit(k))["words"] for k in range(RUN)])).alias("length"))
            .select("doc_id", "version", "i", F.slice("next", F.lit(1), F.col("length")).alias("run"))
            .select("doc_id", "version", "i", F.transform("run", lambda x: x["no"]).alias("numbers"), hashes.alias("hashes"))
            .select("doc_id", "version", "i", "numbers", F.array_min("hashes").alias("fingerprint"),
                    F.element_at("numbers", F.array_position("hashes", F.array_min("hashes")).cast("int")).alias("fingerprint_line"),
                    F.xxhash64("hashes").alias("content")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Numbers of the lines to delete, as ranges: ``doc_id``, ``version``, ``ranges`` of ``first`` to ``last``.

    ``docs`` has ``doc_id``, ``text`` and ``version``, which tells texts with the same id apart.
    """
    # Saved, as counting words takes longer than all else.
    runs = _runs(saved(docs.where("doc_id IS NOT NULL").select("doc_id", "version", _numbered(F.col("text")).alias("lines")), "numbered-lines"))
    place = F.xxhash64("doc_id", "version", "fingerprint_line")
    repeated = saved(runs.groupBy("fingerprint").agg(F.min(place).alias("lo"), F.max(place).alias("hi"))
                     .where("lo < hi").select("fingerprint"), "line-fingerprints")
    runs = saved(join_small(runs, repeated, "fingerprint").select("doc_id", "version", "i", "numbers", "fingerprint", "content"), "line-runs")
    first = saved(runs.groupBy("fingerprint", "content")
                  .agg(F.min(F.struct("doc_id", "version", "i")).alias("first"), F.max(F.struct("doc_id", "version", "i")).alias("last"))
                  .where("first < last").select("fingerprint", "content", "first.*")
                  .toDF("fingerprint", "content", "first_id", "first_version", "first_i"), "line-sources")
    same_text = (F.col("doc_id") == F.col("first_id")) & (F.col("version") == F.col("first_version"))
    # A run that overlaps its own first occurrence isn't a repetition.
    later = F.when(same_text, F.col("i") >= F.col("first_i") + F.size("numbers")).otherwise(True)
    lines = (join_small(runs, first, ["fingerprint", "content"]).where(later)
             .select("doc_id", "version", F.explode("numbers").alias("line")).distinct())
    in_text = Window.partitionBy("doc_id", "version").orderBy("line")
    return (lines.withColumn("island", F.col("line") - F.row_number().over(in_text))
            .groupBy("doc_id", "version", "island").agg(F.min("line").alias("first"), F.max("line").alias("last"))
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` without runs of lines that an earlier place already has.

    A run has three or more lines, or ``MIN_WORDS`` or more words.
    Places are ordered by id, then by line; the first occurrence stays.  Blank
    lines neither count nor interrupt a run, and stay.  All columns are kept;
    ``removed`` is added (or replaced) and counts the deleted lines.  A NULL
    text stays NULL, and a text whose lines all go becomes empty.  Rows with the
    same id and text are one document: all lose the same lines.  Rows with a
    NULL id lose nothing and cost others nothing.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    ranges = saved(repeated_lines(keyed.select("doc_id", "text", "version")), "repeated-lines")
    left = F.array_join(F.filter(_lines(F.col("text")), lambda line, i: ~F.exists(
        "ranges", lambda r: i.between(r["first"], r["last"]))), "\n")
    gone = F.aggregate("ranges", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return (join_small(keyed, ranges, ["doc_id", "version"], "left")
            .select(*[(F.when(F.col("ranges").isNull(), F.col("text")).otherwise(left) if c == text else F.col("row")[c]).alias(c)
                      for c in docs.columns if c != removed], F.coalesce(gone, F.lit(0)).alias(removed)))
