"""From raw documents to training tokens: filter, de-duplicate, decontaminate and encode.

Each stage is a function of (spark, docs, folder of tables) that works on all documents its
predecessor kept. All but the last return the columns of ``docs``, whatever these are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.byte_bpe import default_vocabulary_path, read_vocabulary, round_trip
from netsift.llm.decontamination import find_overlaps
from netsift.llm.jobs import SHINGLE_WORDS
from netsift.llm.language_id import fit_models, identify_language
from netsift.llm.simhash import near_duplicates
from netsift.llm.toxicity import find_passages, fit_toxicity
from netsift.session import checkpoint_root, fresh_folder
from netsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without significant toxic passages; those without text stay."""
    checkpoint_root(spark)
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(find_passages(F.col("text"), model)["score"] < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like one of the collection's languages; those without letters go."""
    return docs.where(~identify_language(F.col("text"), fit_models(docs))["rejected"])


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc``, a row of ``docs``, and its number ``row``, written so that it stays the same.

    Ids may be repeated or missing, so stages tell rows apart by this number.
    """
    path = fresh_folder(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Of equal ids the first row stays, and a row without id only where none in its group has one.
    """
    numbered = number_rows(spark, docs)
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(numbered.select(key.alias("doc_id"), F.col("doc.text").alias("text")), SHINGLE_WORDS)
    copies = found.where("doc_id.row <> component_id.row").select("doc_id.row")
    return numbered.join(copies, "row", "left_anti").select("doc.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    numbered = number_rows(spark, docs)
    found = find_overlaps(numbered.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")),
                          read_table(spark, folder, "benchmark"))
    return numbered.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and the text decoded from them."""
    vocabulary = read_vocabulary(default_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", round_trip(F.col("text"), vocabulary).alias("found"))
    return encoded.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids",
                          F.col("found.decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
