"""Operators that judge each text alone, on small rows and odd ones."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import bpe, quality, range_coder, secret_scan, token_files, toxicity
from strata.llm.personal_data import personal_data
from strata.session import run_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _docs(spark, texts):
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_secrets_follow_constants_to_sensitive_names():
    # Made-up credentials.
    text = 'key = "q8Zx71Lmnop2"\nuser = "somebody99"\ndb_credentials = key\npassword: hunter2hunter2'
    found = {(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text)}
    assert found == {("literal", "q8Zx71Lmnop2"), ("assign", "password: hunter2hunter2")}
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []


# Made-up credentials.
@pytest.mark.parametrize(("text", "found"), [
    ("USER=bob\nDB_PWD=hunter2xyz9\nPORT=1", ["hunter2xyz9"]),
    ("passphrase: Xk29fjqLm  # changed\r\nport: 80", ["Xk29fjqLm"]),
    ("aws_access_key: 9xkQ2mmZ", ["9xkQ2mmZ"]),
    ('password: str = "hunter2xyz9"', ["hunter2xyz9"]),
    ('let pwd: Option<String>="hunter2xyz9";', ["hunter2xyz9"]),
    ("aws_access_key: Zm9vYmFyMTI=", ["Zm9vYmFyMTI="]),
    ("{user: bob, pwd: k9-x!2)Lq}", ["k9-x!2)Lq"]),
    ("DB_PWD=\nLONG_OTHER_NAME=1", []),
    ("pwd = read_value(1)\npwd = config.password\nThe passphrase: nobody knows it", []),
])
def test_secrets_without_quotes_or_behind_a_type(text, found):
    assert [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "literal"] == found


@pytest.mark.parametrize("text", [None, "", "a" * 50_000, "x " * 80_000, "ab" + " " * 1500 + "cd", "a\n\n b's 中é", " " * 200_000])
def test_bpe_decodes_to_the_same_bytes(text):
    split, _ = bpe._encodings(RANKS)
    ids = bpe.encode_text(text, RANKS)
    assert split.decode_bytes(ids.tolist()) == (text or "").encode()
    if len(text or "") < 200_000:
        assert ids.tolist() == split.encode_ordinary(text or "")


def _coded_and_back(blocks):
    frequencies = range_coder.Frequencies.of(blocks)
    coded = range_coder.encode_blocks(blocks, frequencies)
    return coded, range_coder.decode_blocks(coded, range_coder.Frequencies.unpacked(frequencies.packed()))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3), max_size=200), max_size=5))
def test_range_coder_round_trip(blocks):
    blocks = [np.array(b, np.uint32) for b in blocks]
    _, decoded = _coded_and_back(blocks)
    assert len(blocks) == len(decoded) and all(np.array_equal(a, b) for a, b in zip(blocks, decoded))


def test_range_coder_beats_general_compression():
    """Ids drawn like words: few frequent ones, many rare ones, and phrases that come again."""
    random = np.random.default_rng(1)
    ids = np.minimum(random.zipf(1.3, 40 * range_coder.BLOCK), 40_000).astype(np.uint32)
    phrase = random.integers(0, 40_000, 12, np.uint32)
    for at in random.integers(0, len(ids) - 12, 500):
        ids[at:at + 12] = phrase
    blocks = np.split(ids, 40)
    coded, decoded = _coded_and_back(blocks)
    assert np.array_equal(np.concatenate(decoded), ids)
    size = sum(map(len, coded)) + len(range_coder.Frequencies.of(blocks).packed())
    assert size < 0.9 * sum(len(zlib.compress(b.astype("<u2").tobytes(), 9)) for b in blocks)


def test_range_coder_reads_blocks_alone():
    blocks = [np.arange(i, 300, dtype=np.uint32) for i in range(3)]
    frequencies = range_coder.Frequencies.of(blocks)
    coded = range_coder.encode_blocks(blocks, frequencies)
    assert all(np.array_equal(range_coder.decode_blocks([c], frequencies)[0], b) for c, b in zip(coded, blocks))


def test_range_coder_finds_damage():
    ids = np.arange(500, dtype=np.uint32)
    frequencies = range_coder.Frequencies.of([ids])
    coded = range_coder.encode_blocks([ids], frequencies)[0]
    for at in range(12, len(coded) - 8, 7):
        damaged = bytearray(coded)
        damaged[at] ^= 1
        with pytest.raises(ValueError, match="checksum"):
            range_coder.decode_blocks([bytes(damaged)], frequencies)


def test_word_tokenizer_equals_whole_texts():
    word_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up: accents, wide and joined characters, and strings that look like special tokens.
    texts = ["a b  c é éx 😀😀ok <s> </s> [UNK] ﬁ İ", None, "", "\u3000", "a\x00b \x1cq", "中文 字符测试。x", "x\u0085y a  ", "́ ́x a b"]
    tokenizer = token_files.WordTokenizer(word_file)
    for part in (texts[:4], texts[4:], texts):
        for text, ids in zip(part, tokenizer.encode(part, 1)):
            assert ids.tolist() == [*token_files._tokenizer(word_file).encode(text or "", add_special_tokens=False).ids, 1]


def test_token_files_keep_order_and_odd_rows(spark):
    path = run_dir(spark, "test-token-files")
    docs = spark.createDataFrame([(7, "Hello  world's"), (None, "x"), (3, None), (5, ""), (7, "Again")], "doc_id long, text string")
    word_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, word_file, end_id=1)
    rows = token_files.read_token_files(spark.read.parquet(path)).orderBy("start").collect()
    tokenizer = token_files._tokenizer(word_file)
    expected, start = [], 0
    for doc_id, text in [(None, "x"), (3, ""), (5, ""), (7, "Again"), (7, "Hello  world's")]:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [(r["doc_id"], r["start"], zlib.crc32(r["ids"])) for r in rows] == expected


def test_quality_limits_adapt_to_the_group(spark):
    plain = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(30)]
    docs = _docs(spark, [*plain, " ".join(f"w{j}###" for j in range(30)), "one two " * 20, "too short", None, ""])
    rows = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    assert all(rows[i]["kept"] for i in range(30))
    assert not rows[30]["base_failed"] and not rows[30]["kept"]
    assert rows[31]["base_failed"] and rows[31]["n_repeat_words"] == 40
    assert [rows[i]["n_words"] for i in (32, 33, 34)] == [2, 0, 0]
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_segments_hold_the_best_one_and_do_not_overlap(scores):
    found = toxicity.maximal_segments(np.array(scores, float))
    best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
    assert max((s for _, _, s in found), default=0) == max(best, 0)
    assert all(b <= c for (_, b, _), (c, _, _) in zip(found, found[1:]))
    assert all(s == sum(scores[a:b]) > 0 for a, b, s in found)


def test_toxicity_learns_from_labels(spark):
    words = [f"plain{i}" for i in range(50)]
    texts = [" ".join(words[(i * 7 + j) % 50] for j in range(30)) + (" grumblefoo" if i % 4 == 0 else "") for i in range(400)]
    docs = _docs(spark, [*texts, None, "grumblefoo grumblebar"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scored = {r["doc_id"]: r["t"]["score"] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()}
    assert all((scored[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert scored[400] < 0.7 <= scored[401]
    assert toxicity.fit(docs, labels.limit(0)).probability(5.0) < 0.7


def test_personal_data_by_format_and_context(spark):
    # Made-up people and numbers.
    seeds = [f"You can call me at +1 (2{i}4) 555-01{i}7 today" for i in range(10, 22)]
    docs = _docs(spark, [*seeds, "please call me at 555-0199-77 now", "a@b.c_x@d.example 1.2.3.400 10.0.0.1", None, ""])
    rows = {r["doc_id"]: r["spans"] for r in personal_data(docs).collect()}
    assert [[s["kind"] for s in rows[i]] for i in range(12)] == [["phone"]] * 12
    assert [(s["kind"], s["value"]) for s in rows[12]] == [("context", "555-0199-77")]
    assert [(s["kind"], s["value"]) for s in rows[13]] == [("email", "a@b.c"), ("email", "_x@d.example"), ("ip", "10.0.0.1")]
    assert rows[14] == rows[15] == []


def test_identifiers_at_the_end_of_a_sentence(spark):
    # Made-up numbers.
    seeds = [f"You can call me at +1 (2{i}4) 555-01{i}7 today" for i in range(10, 22)]
    ends = ["call me at AB12345.", "call me at AB12346-", "call me at 555-0199...", "call me at AB12347, please", "call me at A1.", "call me at 12.3-"]
    rows = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in personal_data(_docs(spark, [*seeds, *ends])).collect()}
    assert [rows[12 + i] for i in range(6)] == [["AB12345"], ["AB12346"], ["555-0199"], ["AB12347"], [], []]


def test_luhn(spark):
    rows = personal_data(_docs(spark, ["4111 1111 1111 1111", "4111 1111 1111 1112"])).orderBy("doc_id").collect()
    assert [len(r["spans"]) for r in rows] == [1, 0]
    assert re.fullmatch(r"[0-9 ]+", rows[0]["spans"][0]["value"])


def test_long_words_are_context_too(spark):
    """Made-up phone numbers teach the phrase, which then introduces a number without the format."""
    word = "very" * 40
    texts = [f"so call {word}   {' ' * 90}+4930123456{i:02d} now" for i in range(8)] + [f"so call {word} 77123456 now", "so call me 88123456 now"]
    rows = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["spans"]] for r in personal_data(_docs(spark, texts)).collect()}
    assert all([kind for kind, _ in rows[i]] == ["phone"] for i in range(8))
    assert rows[8] == [("context", "77123456")] and rows[9] == []
