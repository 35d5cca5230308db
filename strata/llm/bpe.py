"""Byte-level BPE: texts to token ids and back to the exact bytes.

Ids are packed as little-endian unsigned 32-bit integers in a binary column,
the layout training code maps straight into memory.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.words import portions

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in parts of about this many characters.
PART = 1 << 16
# A space between two word characters always starts a new match of the split pattern.
_SAFE_CUT = re.compile(r"(?<=\w) (?=\w)")
# Runs of white space (as Unicode defines it) that would exhaust the pattern's backtracking stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=4)
def _encodings(rank_file: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of a rank file, and one that takes a whole text as a single match."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                 for name, pattern in (("split", SPLIT_PATTERN), ("whole", r"(?s:.+)")))


def _parts(text: str) -> Iterator[str]:
    """Cut a text where the split pattern starts a new match anyway."""
    start = 0
    while len(text) - start > PART and (cut := _SAFE_CUT.search(text, start + PART)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, rank_file: str) -> np.ndarray:
    """Token ids of one text; special tokens in it are ordinary text."""
    split, whole = _encodings(rank_file)
    ids: list[int] = []
    text, start = text or "", 0
    for run in _LONG_SPACE.finditer(text):
        # The pattern leaves the last space of a run to the word after it.
        end = run.end() if run.end() == len(text) else run.end() - 1
        for part in _parts(text[start:run.start()]):
            ids += split.encode_ordinary(part)
        ids += whole.encode_ordinary(text[run.start():end])
        start = end
    for part in _parts(text[start:]):
        ids += split.encode_ordinary(part)
    return np.array(ids, "<u4")


def token_ids(text: Column, rank_file: str) -> Column:
    """Binary column with the packed ids of a text column; a NULL or empty text has none (empty binary).

    ``rank_file`` must be readable under that path on every executor.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in portions(batches):
            yield pd.Series([encode_text(t, rank_file).tobytes() for t in texts], dtype=object)

    return encode(text)


def round_trip(text: Column, rank_file: str) -> Column:
    """``ids`` as in ``token_ids`` and ``decoded``, the bytes they stand for, in one pass over the texts.

    Calling the two functions one after the other keeps two Python workers busy
    for each task, and both hold texts.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding, _ = _encodings(rank_file)
        for texts in portions(batches):
            ids = [encode_text(t, rank_file) for t in texts]
            yield pd.DataFrame({"ids": [i.tobytes() for i in ids], "decoded": [encoding.decode_bytes(i.tolist()) for i in ids]}, dtype=object)

    return there_and_back(text)


def decoded_bytes(ids: Column, rank_file: str) -> Column:
    """Binary column with the bytes that packed ids stand for; NULL ids give empty bytes.

    Bytes, not text: ids cut at any place may end inside a character.
    """
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding, _ = _encodings(rank_file)
        for packed in batches:
            yield pd.Series([encoding.decode_bytes(np.frombuffer(p or b"", "<u4").tolist()) for p in packed], dtype=object)

    return decode(ids)
