"""The operators of this package, each applied to a whole stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.llm import (
    exact_dedup, language, mixing, near_dedup, nearest, packing, personal_data, quality, resampling, secrets, token_counts, vector_codes, warc,
)
from helixnet.llm.text import crc_bucket
from helixnet.session import new_output_dir
from helixnet.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back, and tell which captures hold a payload and which revisit one."""
    folder = new_output_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables, "pages"), folder)
    captures = warc.assemble_captures(warc.read_archives(spark, folder, with_payload=False)).select(
        F.col("metadata.fields")["key"].cast("long").alias("page_id"), "response.record_id", "response.payload_bytes",
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"), "response.refers_to")
    # A revisit has the length of the payload it refers to.
    held = captures.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("held_by"), F.col("payload_bytes").alias("held_bytes"))
    return captures.join(held, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("held_by").alias("refers_to"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of every document, learned from labelled ones; every third is held out to measure accuracy."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", crc_bucket(F.col("doc_id"), 3) == 1)
    profiles = language.learn_profiles(docs.filter(~F.col("held_out")))
    return language.predict_languages(docs, profiles, keep=("doc_id", "held_out"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learned from labelled ones; every fourth is held out to measure accuracy."""
    held_out = crc_bucket(F.col("doc_id"), 4) == 2
    docs = read_table(spark, tables, "documents")
    model = quality.fit_quality(docs, read_table(spark, tables, "labels").filter(~held_out))
    return quality.score_quality(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have equal texts, and which of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold passwords, tokens, keys and other random strings."""
    return secrets.find_secrets(read_table(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to read, how often and in which order, so that small sources aren't drowned by large ones."""
    return mixing.mix_sources(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), shingle=3, max_bits=2)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, to plan a training run and to find those too long for it."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens with little padding."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest.nearest_neighbours(read_table(spark, tables, "embeddings"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the documents, drawn so that texts resembling the benchmark are likelier."""
    return resampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as 16 bytes, with the error that this leaves per vector and per label."""
    return vector_codes.compress_vectors(read_table(spark, tables, "embeddings"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, payment cards and phone numbers."""
    return personal_data.find_personal_data(read_table(spark, tables, "documents"))
