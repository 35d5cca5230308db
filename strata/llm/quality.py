"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs suit one kind of text: a symbol share that marks junk in news is
normal in source code.  Here every group of documents (language and source)
gets its own limits, taken from quantile sketches of its own signals.

A sketch is a table of counts per logarithmic value bucket, so sketches merge
by adding counts: Spark builds them with map-side partial counts, a hot source
sends no more rows than a small one, and a group with few documents uses the
merged sketch of its language, or of the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.steps import join_small, saved
from strata.llm.words import RangeHash, mix, portions, split_words, window_starts, word_codes

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Weight of a language's limits in those of its sources, and of all documents' limits in those of a language, in documents.
WIDER_WEIGHT = 200
# Neighbouring bucket limits differ by this factor, so quantiles are right to about 1 %.
BUCKET_RATIO = 1.02
# A signal is an outlier this many interquartile ranges beyond the quartiles.
FENCE = 3.0
# Signal: least interquartile range that counts, for groups whose documents are nearly all alike.
SIGNALS = {"word_length": 0.5, "symbols_per_word": 0.02, "duplicate_line_share": 0.2}

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_MEASURES = T.StructType([
    T.StructField(name, T.LongType())
    for name in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
])


def _repeated_words(word_lists: list[list[bytes]], size: int) -> np.ndarray:
    """Words per text that lie in a window of ``size`` words found twice or more in that text."""
    codes, starts = word_codes(word_lists)
    first = window_starts(starts, size)
    text = np.searchsorted(starts, first, "right") - 1
    keys = mix(RangeHash(codes).of(first, first + size) ^ mix(text.astype(np.uint64)))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = first[times[which] > 1]
    depth = np.bincount(repeated, minlength=len(codes) + 1) - np.bincount(repeated + size, minlength=len(codes) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(depth)[:-1] > 0)])
    return covered[starts[1:]] - covered[starts[:-1]]


@F.pandas_udf(_MEASURES)
def _measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in portions(batches):
        texts = [t or "" for t in texts]
        words = [split_words(t) for t in texts]
        lines = [[line for line in t.split("\n") if line.encode().split()] for t in texts]
        yield pd.DataFrame({
            "n_words": [len(w) for w in words],
            "word_chars": [len(b"".join(w).decode()) for w in words],
            "n_symbols": [len(_SYMBOLS.findall(t)) for t in texts],
            "n_lines": [len(x) for x in lines],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": _repeated_words(words, REPEAT_WINDOW),
        })


def _limits(buckets: DataFrame, keys: list[str]) -> DataFrame:
    """Documents and lower and upper fence per group and signal, from bucket counts."""
    merged = buckets.groupBy(*keys, "signal", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "signal")
    counted = (merged.withColumn("upto", F.sum("n").over(group.orderBy("bucket")))
               .withColumn("total", F.sum("n").over(group)))
    value = F.coalesce(F.pow(F.lit(BUCKET_RATIO), F.col("bucket") - 0.5), F.lit(0.0))

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("upto") >= q * F.col("total"), value))

    least = F.element_at(F.create_map(*[F.lit(x) for kv in SIGNALS.items() for x in kv]), F.col("signal"))
    return (counted.groupBy(*keys, "signal")
            .agg(F.first("total").alias("total"), quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
            .withColumn("reach", FENCE * F.greatest(F.col("q3") - F.col("q1"), least))
            .groupBy(*keys)
            .agg(F.first("total").alias("total"), F.map_from_entries(F.collect_list(F.struct(
                "signal", F.struct((F.col("q1") - F.col("reach")).alias("low"),
                                   (F.col("q3") + F.col("reach")).alias("high"))))).alias("limits")))


def _blended(limits: Column, n: Column, wider: Column) -> Column:
    """The limits of ``n`` documents, averaged with those of a wider group that weighs ``WIDER_WEIGHT`` documents."""
    def average(signal: Column, own: Column) -> Column:
        return F.struct(*[((own[end] * n + wider[signal][end] * WIDER_WEIGHT) / (n + WIDER_WEIGHT)).alias(end) for end in ("low", "high")])

    return F.transform_values(limits, average)


def adaptive_limits(measured: DataFrame, keys: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row per group with the map ``limits``: signal to its lowest and highest normal value.

    ``measured`` has the group's key columns and one column per signal.  A NULL
    key is a group of its own.  Documents with a NULL signal don't count.  The
    fewer documents a group has, the more its limits follow those of its
    language, and these in turn those of all documents.
    """
    lang, source = keys
    signals = F.explode(F.map_from_arrays(F.array(*[F.lit(s) for s in SIGNALS]), F.array(*SIGNALS)))
    # A value of 0 has no logarithm and gets the NULL bucket, which sorts first.
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / float(np.log(BUCKET_RATIO))))
    buckets = (measured.select(F.col(lang).alias("lang"), F.col(source).alias("source"), signals.alias("signal", "value"))
               .where("value IS NOT NULL")
               .groupBy("lang", "source", "signal", bucket.alias("bucket")).agg(F.count("*").alias("n")))
    buckets = saved(buckets, "quality-sketches")
    everything = buckets.withColumn("corpus", F.lit(True))
    own = _limits(everything, ["corpus", "lang", "source"])
    by_lang = _limits(buckets, ["lang"]).select(
        F.col("lang").alias("of_lang"), F.col("total").alias("lang_total"), F.col("limits").alias("lang_limits"))
    overall = _limits(everything, ["corpus"]).select("corpus", F.col("limits").alias("all_limits"))
    return (own.join(by_lang, own["lang"].eqNullSafe(by_lang["of_lang"])).join(overall, "corpus")
            .withColumn("lang_limits", _blended(F.col("lang_limits"), F.col("lang_total"), F.col("all_limits")))
            .select("lang", "source", _blended(F.col("limits"), F.col("total"), F.col("lang_limits")).alias("limits")))


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     lang: str = "lang", source: str = "source") -> DataFrame:
    """Measures of every document, and whether to keep it.

    Returns ``doc_id``, the measures, ``base_failed`` (fewer than 20 words, or
    more than 30 % of the words in repeated 8-word windows) and ``kept``: false
    if ``base_failed`` or if a signal lies outside the limits of the document's
    language and source.  One row comes back per input row, repeated rows
    included.  A NULL or empty text has no words and fails; a NULL language or
    source forms a group of its own.  Other columns are ignored.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = (docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                            _measure(F.col(text)).alias("m"))
                .select("doc_id", "lang", "source", "m.*")
                .withColumn("base_failed", base_failed)
                .withColumn("word_length", F.try_divide("word_chars", "n_words"))
                .withColumn("symbols_per_word", F.try_divide("n_symbols", "n_words"))
                .withColumn("duplicate_line_share", F.try_divide("n_dup_lines", "n_lines")))
    measured = saved(measured, "quality-measures")
    # Documents that fail anyway would only blur the limits.
    limits = saved(adaptive_limits(measured.where(~F.col("base_failed"))), "quality-limits")
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    inside = [F.col(s).between(F.col("limits")[s]["low"], F.col("limits")[s]["high"]) for s in SIGNALS]
    normal = inside[0]
    for one in inside[1:]:
        normal = normal & one
    same = measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"])
    # Where every document of a group fails, the group has no limits and needs none.
    return (join_small(measured, limits, same, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(normal, F.lit(False)))
            .drop("of_lang", "of_source", "limits"))
