"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last return
documents with the same columns. ``run`` applies them in turn, storing each result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.llm import exact_dedup, language, mixing, near_dedup, packing
from helixnet.llm.queries import tokenizer_file
from helixnet.session import cut_lineage, new_output_dir
from helixnet.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language (null texts and texts without letters); fill in missing ``lang`` labels.

    If no document has a label, there is nothing to learn languages from, and the labels stay null.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    # Short names, so that no column of the documents meets one of the prediction's.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = dict(zip(docs.columns, plain.columns))
    predicted = language.predict_languages(plain, profiles, text=at["text"], keep=tuple(plain.columns))
    known = predicted.filter(F.col("lang_pred") != language.UNDETERMINED)
    return known.select(*[F.coalesce(c, "lang_pred").alias(name) if name == "lang" else F.col(c).alias(name) for name, c in at.items()])


def _text_hash(docs: DataFrame) -> Column:
    """Tells documents apart that share an id or have none."""
    return F.sha2(F.encode(exact_dedup.normalised(docs["text"]), "UTF-8"), 256)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ``dropped`` (id, hash) pairs, and one row of every other pair."""
    def matches(pairs: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(pairs["_id"]) & (_text_hash(docs) == pairs["_hash"])

    repeated = cut_lineage(docs.groupBy(docs["doc_id"].alias("_id"), _text_hash(docs).alias("_hash")).count().filter("count > 1").drop("count"))
    if repeated.isEmpty():
        return docs.join(dropped, matches(dropped), "left_anti")
    dropped = cut_lineage(dropped)
    others = dropped.unionByName(repeated)
    # Only rows that have copies are shuffled by content; each task first drops its own copies.
    again = repeated.join(dropped, repeated["_id"].eqNullSafe(dropped["_id"]) & (repeated["_hash"] == dropped["_hash"]), "left_anti")
    single = docs.join(again, matches(again), "left_semi").withColumn("_hash", _text_hash(docs)).dropDuplicates(["doc_id", "_hash"]).drop("_hash")
    return docs.join(others, matches(others), "left_anti").unionByName(single)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    dropped = exact_dedup.exact_duplicates(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_hash"))
    return _without(docs, dropped)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id. Documents without id come last."""
    document = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("_id"), _text_hash(docs).alias("_hash"))
    groups = near_dedup.near_duplicates(docs.select(document.alias("document"), "text"), key="document", shingle=3, max_bits=2)
    return _without(docs, groups.filter(F.col("document") != F.col("component_id")).select("document._id", "document._hash"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, so that large sources weigh less. Every document stays."""
    uses = mixing.mix_sources(docs).select(F.col("doc_id").alias("_id"), "pass").distinct()
    return docs.join(uses, docs["doc_id"].eqNullSafe(uses["_id"])).select(docs["*"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each to what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
