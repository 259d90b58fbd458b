"""Turns a table of documents into a clean, mixed and encoded training stream.

``STAGES`` lists the steps in order. Each takes the session, what the step before it kept, and
the folder of the input tables, and returns documents with the columns they came with; the last
adds the token ids and each document's ``position``, by which the stream is ordered. ``run`` writes each
step's result under the shared checkpoint folder and reads it back, so a lost executor costs no more than
the step that runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.jobs import id_remainder, piece_model
from boxoffice.llm.langid import UNDETERMINED, identify_language, train_trees
from boxoffice.llm.lines import dedup_lines
from boxoffice.llm.mixing import mix_sources
from boxoffice.llm.pieces import encode_texts
from boxoffice.llm.simhash import simhash_groups
from boxoffice.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told (no text or no letter) and fill in missing labels."""
    trees = train_trees(docs.where(id_remainder("doc_id", 3) != 1))
    known = identify_language(_packed(docs), trees).where(F.col("lang_pred") != UNDETERMINED)
    return _unpacked(known, docs, lang=F.coalesce("document.lang", "lang_pred"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that earlier documents have; a document that had no others goes."""
    cut = dedup_lines(_packed(docs)).where((F.col("cut_lines") == 0) | (F.col("text") != ""))
    return _unpacked(cut, docs, n_chars=F.char_length("text").cast(docs.schema["n_chars"].dataType))


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text of each document beside its other columns in one, so that none clashes with new ones."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    changed["text"] = F.col("text")
    return rows.select(*[changed[c].alias(c) if c in changed else F.col("document")[c].alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash_groups(docs, shingle_words=4, max_bits=4)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in the order of the mixture; the files hold them in that order."""
    return mix_sources(docs).orderBy("position").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text, their number, and the text's ``position`` in the stream.

    Files are read in any order, so the position names the file of the mixed documents and the row in it.
    A column that the documents already have under one of these names is kept as ``document_`` and the name.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("int")
    position = F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"), F.col("_metadata.row_index").alias("row"))
    columns = [F.col(c).alias(f"document_{c}" if c in ("ids", "n_tokens", "position") else c) for c in docs.columns]
    return encode_texts(docs.select(*columns, position.alias("position")), piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
