"""The corpus operators applied to the tables of a folder, with production parameters.

Every function takes (spark, folder), reads the whole ``documents`` table and
returns one row per document or per finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    bpe,
    decontamination,
    fingerprint_groups,
    line_dedup,
    near_duplicates,
    periodic_runs,
    personal_data,
    quality,
    ranked_search,
    secret_scan,
    substring_dedup,
    token_files,
    toxicity,
)
from strata.session import run_dir

# Ends every document in the token files.
END_ID = 1
# Texts with this score or more count as toxic.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the adaptive quality limits keep it."""
    verdicts = quality.quality_verdicts(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, *[c for c in verdicts.columns if c not in first])


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts per known format, and all spans."""
    spans = F.col("found")
    known = F.filter(spans, lambda s: s["kind"] != "literal")
    return (_table(spark, folder, "documents")
            .select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
            .select("doc_id", *[_count(spans, k).alias(f"n_{k}") for k in secret_scan.KINDS if k != "literal"],
                    F.sha2(_joined(known), 256).alias("base_sha256"), _joined(spans).alias("spans"), _count(spans, "literal").alias("n_literal")))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids and the bytes decoded from them, as counts and digests."""
    return encoded(_table(spark, folder, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    """Token ids of each document (packed, see ``bpe``), their number, and digests of the ids and of the decoded bytes."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return (docs.select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("t")).select("doc_id", "t.*")
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, by a model fitted on the labels that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                    F.size("t.passages").alias("n_passages")))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document, as read back from compressed token files."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer_file("word_bpe_49k.json"), END_ID)
    return (token_files.read_token_files(spark.read.parquet(path))
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, by pairs of words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that earlier documents repeat, and a digest of what is left."""
    return (substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without runs of lines that earlier documents have."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "n_removed_lines", "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts per format, and all spans."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"] != "context")
    return (personal_data.personal_data(_table(spark, folder, "documents"))
            .select("doc_id", *[_count(spans, k).alias(f"n_{k}") for k in personal_data.KINDS if k != "context"],
                    F.sha2(_joined(known), 256).alias("base_sha256"), _joined(spans).alias("spans"), _count(spans, "context").alias("n_context")))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Passages of each document that repeat without a gap: their number, the longest, digests of all and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("t")).select("doc_id", "t.*")
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and the group of documents with similar ones."""
    return (fingerprint_groups.fingerprint_groups(_table(spark, folder, "documents"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
