"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.alignment import align_tokens, rate_links
from netsift.llm.byte_bpe import default_vocabulary_path, read_vocabulary, round_trip
from netsift.llm.decontamination import find_overlaps
from netsift.llm.divergence import compare_sources
from netsift.llm.language_id import fit_models, identify_language
from netsift.llm.license_scan import index_templates, scan_licenses, summarise_licenses
from netsift.llm.packing import pack_documents
from netsift.llm.sharding import read_shards, write_shards
from netsift.llm.simhash import near_duplicates
from netsift.llm.text import fold
from netsift.llm.token_files import ids_crc32, read_tokens, write_tokens
from netsift.llm.topk import exact_top_k, scaled
from netsift.llm.toxicity import find_passages, fit_toxicity
from netsift.session import checkpoint_root, fresh_folder
from netsift.sources.tables import read_table

#: Words of a shingle in the job for near duplicates.
SHINGLE_WORDS = 3
#: Id that the job for token files puts after each document.
END_ID = 2
#: Text that the job for shards puts in one shard at most.
SHARD_BYTES = 8 << 20


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models of the other three quarters of the collection."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_language(F.col("text"), fit_models(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of labelled documents outside the held-out fifth."""
    checkpoint_root(spark)
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), find_passages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        "found.passages")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash over three-word shingles."""
    checkpoint_root(spark)
    return near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with the place and extent of the overlap."""
    checkpoint_root(spark)
    return find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def byte_bpe_job(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every document by a rank file, decode the ids again, and return digests of both."""
    vocabulary = read_vocabulary(ranks or default_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), vocabulary).alias("found"))
    return docs.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("found.ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("found.decoded", 256).alias("decoded_sha256"))


def token_files_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of every document to token files and describe what they hold."""
    path = fresh_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path,
                 tokenizer or default_vocabulary_path("word_bpe_49k.json"), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding"), 64).alias("vector"))
    return exact_top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of at most 8 MiB of text, and list which holds which."""
    checkpoint_root(spark)
    path = fresh_folder(spark, "shards")
    write_shards(read_table(spark, folder, "documents"), path, SHARD_BYTES)
    return read_shards(spark, path).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or contains, and where."""
    docs = read_table(spark, folder, "documents")
    return summarise_licenses(scan_licenses(docs, index_templates(docs)))


def token_alignment_job(spark: SparkSession, folder: str, byte_level: str | None = None,
                        pieces: str | None = None) -> DataFrame:
    """Align every document's tokens by two tokenizers, and rate the links by the whole collection."""
    path = fresh_folder(spark, "alignment")
    aligned = align_tokens(read_table(spark, folder, "documents"), byte_level or default_vocabulary_path("byte_bpe_50k.json"),
                           pieces or default_vocabulary_path("piece_bpe_32k.model"), digest=True)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return rate_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each two sources of a language differ in their words, and which words are typical of each."""
    checkpoint_root(spark)
    return compare_sources(read_table(spark, folder, "documents"))


def packing_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens, and list the pieces of each."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer or default_vocabulary_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", F.size("ids").cast("long").alias("length"), ids_crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
