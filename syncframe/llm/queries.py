"""Ready-to-run jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm import fill_middle, language, license_scan, merge_replay, near_lines, near_text, near_vectors, packing, piece_counts, quality_rules, sequence_files, shared_passages
from syncframe.sources.workspace import new_run_dir

#: How the texts of a rank file's vocabulary are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _vocabulary(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as sequence files and read back: place, length and checksum of each."""
    placed = sequence_files.write(_table(spark, folder, "documents"), new_run_dir(spark, "sequences"), _vocabulary("byte_bpe_50k.json"))
    found = sequence_files.read(placed, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long")
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 4096 tokens."""
    counted = piece_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), _vocabulary("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its window of 1024 tokens and its offset there."""
    packed = packing.pack(_table(spark, folder, "documents").select("doc_id", "text"), _vocabulary("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", F.col("piece_start").alias("start"), F.col("piece_length").alias("length"), F.col("piece_crc32").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return merge_replay.digests(_table(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"), SPLIT_PATTERN)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is arranged for filling its middle, with digests of the new text and of the one restored from it."""
    arranged = fill_middle.restored(fill_middle.transform(_table(spark, folder, "documents").select("doc_id", "text")))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document mentions, and where."""
    return license_scan.scan(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those with a cosine of at least 0.9."""
    return near_vectors.link(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document among those that share 85 % of their five-word shingles."""
    return near_text.link(_table(spark, folder, "documents"))


def risk_controlled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules of its language."""
    judged = quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "failed_rules")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them and tested on the rest."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.fit(docs.where("not held_out"))
    found = language.predict(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat a line of an earlier one, but for an edit."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id").join(near_lines.repeated_lines(docs), "doc_id", "left")
    numbers = F.coalesce("line_numbers", F.array().cast("array<long>"))
    return found.select("doc_id", F.size(numbers).cast("long").alias("n_removed"), numbers.alias("line_numbers"))


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less the passages of 50 words that an earlier document has, as a digest of the words left."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    left = shared_passages.without_spans(docs, shared_passages.repeated_windows(docs))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
