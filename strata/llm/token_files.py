"""Write a corpus as files of compressed token ids in document order, and read them back.

A file is a Parquet table of records.  A record holds whole documents: their
ids and lengths, how frequent each token id is in them, and their token ids cut
into independently coded blocks (``range_coder``).  Spark writes the records, so a lost task leaves nothing
half-written, and the files can lie in any store that Spark reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.range_coder import BLOCK, Frequencies, decode_blocks, encode_blocks
from strata.llm.steps import join_small

# Token ids per record, but for documents that are longer alone.
RECORD = 2048 * BLOCK
# Distinct words whose ids a Python process remembers, from one task to the next.
_REMEMBERED = 500_000
# ``doc_ids`` are packed 64-bit integers; the first ``n_without_id`` of them stand for NULL.
_RECORDS = "file int, record int, n_without_id int, doc_ids binary, lengths array<long>, n_tokens long, frequencies binary, blocks array<binary>"


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordTokenizer:
    """Token ids of texts, for tokenizers that never join characters across white space.

    That holds where the tokenizer drops white space before it merges, as
    word-end BPE does.  A text's ids are then those of its words in turn, and
    each distinct word has to be encoded only once.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = _tokenizer(path)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[bytes, int] = {}
        # Word number i has the ids from _ends[i - 1] to _ends[i].
        self._ids, self._ends = np.array([], np.uint32), np.array([], np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, joined by spaces, in one call; each id belongs to the word that it starts in."""
        texts = [w.decode() for w in words]
        found = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        word_ends = np.cumsum([len(t) + 1 for t in texts])
        starts = np.array([start for start, _ in found.offsets], np.int64)
        self._ends = np.concatenate([self._ends, len(self._ids) + np.searchsorted(starts, word_ends)])
        self._ids = np.concatenate([self._ids, np.array(found.ids, np.uint32)])
        self._number.update(zip(words, range(len(self._number), len(self._number) + len(words))))

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of each text, followed by ``end_id``."""
        words = [(t or "").encode().split() for t in texts]
        if len(self._number) > _REMEMBERED:
            self._forget()
        new = set(chain.from_iterable(words)).difference(self._number)
        if new:
            self._learn(list(new))
        numbers = np.fromiter(map(self._number.__getitem__, chain.from_iterable(words)), np.int64)
        ends = self._ends[numbers]
        begins = np.where(numbers > 0, self._ends[numbers - 1], 0) if len(numbers) else ends
        upto = np.concatenate([[0], np.cumsum(ends - begins)])
        ids = self._ids[np.repeat(begins - upto[:-1], ends - begins) + np.arange(upto[-1])]
        bounds = upto[np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])]
        end = np.array([end_id], np.uint32)
        return [np.concatenate([ids[a:b], end]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, with the words that earlier tasks met."""
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every document, in ascending order of ``doc_id``, below ``path``.

    Each document ends with ``end_id``; one without text has that id only.
    Rows with a NULL id come first, rows with the same id in order of their
    texts.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, file = word_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        record, size = 0, 0

        def packed() -> pd.DataFrame:
            every = np.concatenate(ids)
            blocks = [every[i:i + BLOCK] for i in range(0, len(every), BLOCK)]
            frequencies = Frequencies.of(blocks)
            return pd.DataFrame({"file": [file], "record": [record],
                                 "n_without_id": [keys.count(None)],
                                 "doc_ids": [np.array([k or 0 for k in keys], np.int64).tobytes()], "lengths": [[len(x) for x in ids]],
                                 "n_tokens": [len(every)], "frequencies": [frequencies.packed()], "blocks": [encode_blocks(blocks, frequencies)]})

        for batch in batches:
            for lo in range(0, len(batch), 200):
                part = batch.iloc[lo:lo + 200]
                for key, found in zip(part["doc_id"], tokenizer.encode(part["text"].tolist(), end_id)):
                    if ids and size + len(found) > RECORD:
                        yield packed()
                        keys, ids, record, size = [], [], record + 1, 0
                    keys.append(None if pd.isna(key) else int(key))
                    ids.append(found)
                    size += len(found)
        if ids:
            yield packed()

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(records, _RECORDS).write.parquet(path))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents in a table of records: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are packed as
    little-endian unsigned 32-bit integers.  A damaged block is an error.
    """
    sizes = files.select("file", "record", "n_tokens")
    # One row per file reaches the driver.
    totals = sorted(sizes.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect(), key=lambda r: r["file"])
    before = np.concatenate([[0], np.cumsum([r["n"] for r in totals])]).tolist()
    file_starts = {r["file"]: start for r, start in zip(totals, before)}

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.concatenate(decode_blocks(list(row.blocks), Frequencies.unpacked(row.frequencies))).astype("<u4")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                doc_ids = pd.array(np.frombuffer(row.doc_ids, np.int64), "Int64")
                doc_ids[:row.n_without_id] = pd.NA
                yield pd.DataFrame({
                    "doc_id": doc_ids,
                    "start": starts + row.first + file_starts[row.file],
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    earlier = sizes.select("file", "record", (
        F.sum("n_tokens").over(Window.partitionBy("file").orderBy("record")) - F.col("n_tokens")).alias("first"))
    return join_small(files, earlier, ["file", "record"]).mapInPandas(documents, "doc_id long, start long, ids binary")
