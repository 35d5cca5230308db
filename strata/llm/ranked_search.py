"""Rank all documents for many queries at once, sharing the work that queries have in common.

1. Queries are taken in blocks of bounded size.  Terms that occur in the same
   queries of a block form a set; sets that several queries share are added up
   to larger ones, pair by pair.  The result is a graph without cycles, from
   terms over shared sets to queries.
2. One pass counts the block's terms in every document and, summed up by Spark,
   in how many documents each occurs.
3. Scores follow the graph: what a document gains from a shared set is computed
   once and used for all queries that hold the set.
4. Each task keeps the best documents it has seen for each query, and Spark
   merges those.

Every document is scored for every query, so results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from strata.llm.steps import saved
from strata.llm.words import portions

# Most queries, and characters of queries, in a block.
BLOCK_QUERIES, BLOCK_CHARS = 500, 4_000_000
# Sets are only merged if this many queries hold both.  More merging costs more than it saves.
MIN_SHARED = 4
# Most sets that are considered for merging.
MERGED_SETS = 3000
# Cells of the table of sets and documents that a task works on.
_CELLS = 4_000_000
# ASCII letters and digits and all other characters make up terms; A to Z become lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in UTF-8."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


@dataclass
class SharingPlan:
    """How scores of queries are put together from terms.

    Sets are numbered.  ``term_of`` and ``set_of`` say which terms make up the
    first ones.  Every entry of ``rounds`` then adds new sets, each the sum of
    two earlier ones.  ``parts`` are the sets of all queries, one query after the
    other, and ``first`` says where each of the queries ``queries`` starts.
    """

    term_of: np.ndarray
    set_of: np.ndarray
    rounds: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    first: np.ndarray
    queries: np.ndarray
    n_sets: int


def sharing_plan(queries: list[Counter]) -> SharingPlan:
    """Mine the sets of terms that queries share; each query counts its terms by number."""
    holders: dict[tuple[int, int], list[int]] = {}
    for number, counted in enumerate(queries):
        for term, times in counted.items():
            for repeat in range(times):  # a term that a query repeats is in it several times
                holders.setdefault((term, repeat), []).append(number)
    sets: dict[tuple[int, ...], int] = {}
    set_of = np.array([sets.setdefault(tuple(held), len(sets)) for held in holders.values()], np.int64)
    term_of = np.array([term for term, _ in holders], np.int64)
    uses = np.zeros((len(sets), len(queries)), bool)
    for held, number in sets.items():
        uses[number, list(held)] = True
    rounds = []
    while len(uses):
        busy = np.flatnonzero(uses.sum(axis=1) >= MIN_SHARED)
        busy = np.sort(busy[np.argsort(-uses[busy].sum(axis=1), kind="stable")[:MERGED_SETS]])
        if len(busy) < 2:
            break
        held = uses[busy].astype(np.float32)
        both = held @ held.T
        np.fill_diagonal(both, 0)
        best = both.argmax(axis=1)
        # Pairs that suit each other best; there is always one, the first with the most queries.
        one = np.flatnonzero((best[best] == np.arange(len(busy))) & (np.arange(len(busy)) < best) & (both.max(axis=1) >= MIN_SHARED))
        if not len(one):
            break
        one, other = busy[one], busy[best[one]]
        common = uses[one] & uses[other]
        uses[one] &= ~common
        uses[other] &= ~common
        uses = np.concatenate([uses, common])
        rounds.append((one, other))
    found = np.flatnonzero(uses.any(axis=0)) if len(uses) else np.zeros(0, np.int64)
    query, parts = np.nonzero(uses.T)
    return SharingPlan(term_of, set_of, rounds, parts, np.searchsorted(query, found), found, len(uses))


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document, and how often it holds those of the vocabulary."""
    @F.pandas_udf("n_terms bigint, terms array<int>, times array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in portions(batches):
            found = [terms(t) for t in texts]
            counts = [Counter(map(vocabulary.get, t)) for t in found]
            for counted in counts:
                counted.pop(None, None)
            yield pd.DataFrame({"n_terms": [len(t) for t in found], "terms": [list(c) for c in counts], "times": [list(c.values()) for c in counts]})

    return docs.select("doc_id", count("text").alias("counted")).select("doc_id", "counted.*")


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best documents of each query, sorted by query; equal scores by id."""
    order = np.lexsort((doc, -score, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def _scored(counted: DataFrame, plan: SharingPlan, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query."""
    by_term = np.argsort(plan.term_of, kind="stable")
    set_of, first_set = plan.set_of[by_term], np.searchsorted(plan.term_of[by_term], np.arange(len(weights) + 1))
    at_once = max(_CELLS // max(plan.n_sets, 1), 1)

    def scores(rows: pd.DataFrame) -> np.ndarray:
        """Scores of all queries (rows) for some documents (columns)."""
        doc = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
        term, times = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["times"].to_list()).astype(np.int64)
        length = 25 + 75 * rows["n_terms"].to_numpy(np.int64) * n_docs // n_terms
        gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        n_sets = first_set[term + 1] - first_set[term]
        place = np.repeat(first_set[term] - np.cumsum(n_sets) + n_sets, n_sets) + np.arange(n_sets.sum())
        table = np.zeros((plan.n_sets, len(rows)), np.int64)
        np.add.at(table.reshape(-1), set_of[place] * len(rows) + np.repeat(doc, n_sets), np.repeat(gain, n_sets))
        done = plan.n_sets - sum(len(one) for one, _ in plan.rounds)
        for one, other in plan.rounds:
            table[done:done + len(one)] = table[one] + table[other]
            done += len(one)
        return np.add.reduceat(table[plan.parts], plan.first, axis=0)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query, doc, score = (np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            for lo in range(0, len(batch), at_once):
                rows = batch.iloc[lo:lo + at_once]
                table = scores(rows)
                # Scores that the k-th best so far beats need no sorting.
                least = np.ones(len(plan.queries), np.int64)
                full, n = np.unique(query, return_counts=True)
                least[full[n == k]] = score[np.cumsum(n)[n == k] - 1]
                q, d = np.nonzero(table >= least[:, None])
                query, doc, score = (np.concatenate(pair) for pair in ((query, q), (doc, rows["doc_id"].to_numpy()[d]), (score, table[q, d])))
                kept = _best(query, doc, score, k)
                query, doc, score = query[kept], doc[kept], score[kept]
        yield pd.DataFrame({"query": plan.queries[query], "doc_id": doc, "score": score})

    return counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInPandas(rank, "query bigint, doc_id bigint, score bigint")


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in blocks of bounded size; a longer one makes a block by itself."""
    block, chars = [], 0
    for row in queries.toLocalIterator():
        size = len(row["text"] or "")
        if block and (len(block) == BLOCK_QUERIES or chars + size > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(row)
        chars += size
    if block:
        yield block


def _ranked_block(docs: DataFrame, block: list[Row], k: int, id_type: str) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    queries = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(row["text"])) for row in block]
    counted = saved(_counted(docs, vocabulary), "term-counts").where("n_terms > 0")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # At most one row for each term of the block.
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    best = _scored(counted, sharing_plan(queries), weights, n_docs, n_terms, k)
    place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ids = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"query bigint, item_id {id_type}")
    return saved(best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
                 .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"), "ranked-documents")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
                     text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Rare terms, terms that a document repeats, and short documents score higher
    (BM25, in whole numbers).  Only scores above 0 count, so a query may have
    fewer documents, and one without terms (NULL or empty) has none.  Equal
    scores are ranked by ascending id.  Every row of ``queries`` is ranked by
    itself, also if ids repeat.  Repeated documents count and rank each time.  A
    document with a NULL id counts in the statistics, but is never returned.
    Ids of documents are whole numbers.  Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    id_type = queries.schema["item_id"].dataType.simpleString()
    ranked = [_ranked_block(docs, block, k, id_type) for block in _blocks(queries)]
    none = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, ranked) if ranked else none
