"""Cleaning and packing of a text corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns them with the
same columns; the last returns where each piece of them is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm import language, near_lines, near_text, packing, shared_passages
from syncframe.sources.workspace import new_run_dir, write_table


def _like(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` that fits the text again."""
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without a letter, or unlike every language that is labelled."""
    return language.predict(docs, language.fit(docs)).where("not rejected").select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out lines that an earlier document has, and documents of which nothing is left."""
    return _like(near_lines.without_lines(docs, near_lines.repeated_lines(docs)), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Documents without an id stay, as nothing could tell them apart; a row that is repeated stays once.
    """
    found = near_text.link(docs, percent=80).where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    found = write_table(found.where("not kept or times > 1"), new_run_dir(spark, "repeated-documents"))
    # Nearly all rows only pass by; just those with a repeated id are compared whole.
    once = docs.join(found.select("doc_id"), "doc_id", "left_anti")
    again = docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(docs.columns).unionByName(again.select(docs.columns))


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out passages of 50 words that an earlier document has, and documents of which nothing is left."""
    left = shared_passages.without_spans(docs, shared_passages.repeated_windows(docs))
    return _like(left.where("n_removed = 0 or n_removed < n_words"), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into windows of 1024 tokens."""
    return packing.pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near-duplicates", distinct_documents),
    ("passages", distinct_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages; each is written before the next one reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
