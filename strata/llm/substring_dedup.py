"""Remove passages that an earlier document already has, by a compacted de Bruijn graph.

Every window of 13 words is an edge of the graph.  Looking up each edge on its
own would move every word of the corpus several times, so edges are compacted:

1. Each edge is filed under its smallest inner word group, its anchor.  Next to
   each other, edges mostly share their anchor and form one path.
2. Spark groups the paths by anchor.  An anchor met in one document only holds
   no repetition, and a table of bits keeps most such paths out of the joins.
   Where all documents continue alike, the path does not branch, and its first
   document settles all of its edges at once.
3. Where paths branch, at the ends of repeated passages, they are opened into
   their single edges, and these are looked up.
4. The repeated edges, merged into ranges of words, are brought back to their
   documents and mark the words to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.key_bits import KeyBits, key_bits
from strata.llm.steps import join_small, saved
from strata.llm.words import RangeHash, as_signed, portions, split_words, window_starts, word_codes

WINDOW = 13
ANCHOR = 5

_KEPT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])


def _paths(texts: list[str | None]) -> tuple[pd.DataFrame, RangeHash, np.ndarray]:
    """Paths of all texts: text, anchor, path, first word and number of edges; and the batch's hashes and text starts."""
    codes, starts = word_codes(split_words(t) for t in texts)
    hashes = RangeHash(codes)
    edges = window_starts(starts, WINDOW)
    if not len(edges):
        none = np.array([], np.int64)
        return pd.DataFrame({c: none for c in ("text_no", "anchor", "path", "first", "n")}), hashes, starts
    at = np.arange(len(codes) - ANCHOR + 1)
    groups = hashes.of(at, at + ANCHOR)
    least = np.lib.stride_tricks.sliding_window_view(groups, WINDOW - ANCHOR + 1).argmin(axis=1)
    anchor = edges + least[edges]
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    n = np.diff(first, append=len(edges))
    begin = edges[first]
    text = np.searchsorted(starts, begin, "right") - 1
    return pd.DataFrame({
        "text_no": text, "anchor": as_signed(groups[anchor[first]]), "path": as_signed(hashes.of(begin, begin + n - 1 + WINDOW)),
        "first": begin - starts[text], "n": n}), hashes, starts


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in portions(batches, "text"):
        paths, _, _ = _paths(batch["text"].tolist())
        yield pd.DataFrame({"anchor": paths["anchor"], "path": paths["path"], "doc_id": batch["doc_id"].to_numpy()[paths["text_no"]]})


def _placed_paths(repeated: KeyBits, branching: KeyBits) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Paths that may be repeated; those that may branch bring their single edges along."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches, "text"):
            paths, hashes, starts = _paths(batch["text"].tolist())
            paths = paths[repeated.may_hold(paths["anchor"].to_numpy())]
            text, first = paths["text_no"].to_numpy(), paths["first"].to_numpy()
            n = np.where(branching.may_hold(paths["anchor"].to_numpy()), paths["n"], 0)
            ends = np.cumsum(n)
            begin = np.repeat(first + starts[text] - (ends - n), n) + np.arange(n.sum())
            edges = as_signed(hashes.of(begin, begin + WINDOW))
            ids = batch[["doc_id", "version"]].iloc[text].reset_index(drop=True)
            yield pd.concat([ids, paths[["anchor", "first", "n"]].reset_index(drop=True)], axis=1).assign(
                edges=pd.Series([edges[a:b] for a, b in zip(ends - n, ends)], dtype=object))
    return place


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping and adjoining spans of each document as one, all spans of a document in one array."""
    document = ["doc_id", "version"]
    by_place = Window.partitionBy(*document).orderBy("first")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("opens", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*document, "span").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy(*document).agg(F.collect_list(F.struct("first", "end")).alias("spans")))


def _without(text: Column, spans: Column) -> Column:
    @F.pandas_udf(_KEPT)
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, removed):
            words = split_words(text)
            keep = np.ones(len(words), bool)
            for r in ranges if ranges is not None else ():
                keep[r["first"]:r["end"]] = False
            kept = [w for w, k in zip(words, keep) if k]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut(text, spans)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the words that an earlier document has in the same surroundings.

    A word goes if it lies in a run of 13 words that also occurs in a document
    with a smaller id.  Runs are judged on the input, not on what is left.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces, for every row.  A NULL or empty text has no
    words.  Repetitions within a document stay, and so do those between rows
    with the same id.  Rows with a NULL id lose nothing and cost others nothing.
    Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    known = docs.where("doc_id IS NOT NULL")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    anchors = (known.select("doc_id", "text").mapInPandas(_anchors, f"anchor long, path long, doc_id {id_type}")
               .groupBy("anchor").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"),
                                      F.min("path").alias("path"), F.max("path").alias("other_path"))
               .where("source < last").select("anchor", "source", (F.col("path") != F.col("other_path")).alias("branches")))
    anchors = saved(anchors, "repeated-anchors")
    placed = known.mapInPandas(_placed_paths(key_bits(anchors, "anchor"), key_bits(anchors.where("branches"), "anchor")),
                               f"doc_id {id_type}, version long, anchor long, first long, n long, edges array<long>")
    paths = saved(join_small(placed, anchors, "anchor").where("branches OR source < doc_id")
                  .select("doc_id", "version", "anchor", "first", "n", "branches", F.when(F.col("branches"), F.col("edges")).alias("edges")),
                  "repeated-paths")

    edges = (paths.where("branches").select("doc_id", "version", "anchor", "first", F.posexplode("edges").alias("i", "edge"))
             .select("doc_id", "version", "anchor", "edge", (F.col("first") + F.col("i")).alias("first")))
    sources = saved(edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
                    .where("source < last").select("anchor", "edge", "source"), "repeated-edges")

    spans = (paths.where("NOT branches").select("doc_id", "version", "first", (F.col("first") + F.col("n") - 1 + WINDOW).alias("end"))
             .unionByName(join_small(edges, sources, ["anchor", "edge"]).where("source < doc_id")
                          .select("doc_id", "version", "first", (F.col("first") + WINDOW).alias("end"))))
    removed = saved(_merged(spans), "repeated-spans")
    return (join_small(docs, removed, ["doc_id", "version"], "left")
            .select("doc_id", _without(F.col("text"), F.col("spans")).alias("r")).select("doc_id", "r.*"))
