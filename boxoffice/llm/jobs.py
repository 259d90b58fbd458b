"""The operators of this package run on the tables of a folder with their production settings.

Each job takes the session and the folder, which holds one Parquet dataset for each table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.classlm import score_texts, train_class_model
from boxoffice.llm.clusters import cluster_vectors
from boxoffice.llm.langid import identify_language, train_trees
from boxoffice.llm.lines import dedup_lines
from boxoffice.llm.mixing import mix_sources
from boxoffice.llm.neighbours import nearest_neighbours
from boxoffice.llm.passages import repeated_passages
from boxoffice.llm.pieces import decode_ids, encode_texts
from boxoffice.llm.quality import quality_rules
from boxoffice.llm.simhash import simhash_groups
from boxoffice.llm.suffixes import remove_repeated_strings
from boxoffice.llm.webpages import extract_main_text


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def id_remainder(doc_id: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's text, which splits documents alike on every run (null: as empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % divisor


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest other vectors of every hundredth embedding (``vec_id`` divisible by 100)."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a training stream that lifts small sources."""
    mixed = mix_sources(_table(spark, root, "documents").select("doc_id", "source"))
    return mixed.select("doc.doc_id", "doc.source", "block", "slot", "position")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words or more that a document repeats from an earlier one."""
    return repeated_passages(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again: ``exact`` tells whether the text came back."""
    model = piece_model()
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text"), model)
    return decode_ids(encoded, model).select("doc_id", "n_tokens", "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every text under a class model of about six sevenths of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    model = train_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, root, "pages"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the blocks of lines that an earlier one has, and the number of lines cut."""
    return dedup_lines(_table(spark, root, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text, learned from the labels of two thirds of the documents."""
    docs = _table(spark, root, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    trees = train_trees(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality_rules(_table(spark, root, "documents"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Size and hash of what is left of every text without the 100-byte strings that stand earlier too."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return remove_repeated_strings(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding of 64 components after ten rounds of integer k-means."""
    return cluster_vectors(_table(spark, root, "embeddings"))
