"""The operators of this package over the tables of a data folder.

Every function takes ``(spark, data_dir)``.  Tokenizer files come from the folder
that the environment variable ``TOKENIZER_DIR`` names, read on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm import (
    collocations,
    language_id,
    licences,
    mixing,
    packing,
    repeated_text,
    simhash,
    token_counts,
    top_k,
    vector_tree,
    web_archives,
)
from logbeam.sources.tables import table_path
from logbeam.sources.workspace import job_root


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence texts and notices in every document."""
    return licences.document_licences(read(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows found for each twentieth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return vector_tree.nearest_neighbours(spark, embeddings, F.col("vec_id") % 20 == 0, 20)


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.document_token_counts(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(spark, read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_languages(read(spark, data_dir, "documents")).select(
        "doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_plan(read(spark, data_dir, "documents"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the text that an earlier one has too."""
    kept = repeated_text.without_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096, with a checksum of the ids."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        packed = packing.pack_documents(read(spark, data_dir, "documents"), file.read())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best of all rows for each hundredth embedding, in whole steps of 1/1024.

    An empty vector takes part and scores 0.  Scores beyond 64 bits are the nearest 64-bit number.
    """
    vectors = read(spark, data_dir, "embeddings").filter(top_k.is_finite_vector("embedding"))
    whole = vectors.select("vec_id", top_k.in_whole_steps("embedding", 1024).alias("vector"))
    return top_k.exact_top_k(whole, F.col("vec_id") % 100 == 0, 10).withColumn("score", top_k.as_long("score"))


def firm_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most firmly."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def pages_in_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC archives of all pages hold, written and read back."""
    folder = f"{job_root(spark, 'page_archives', data_dir)}/archives"
    return web_archives.archived_pages(spark, read(spark, data_dir, "pages"), folder)
