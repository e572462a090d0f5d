"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)``.  ``docs`` has the columns of the
``documents`` table and so has what a stage returns, except the last one's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm import language_id, mixing, packing, repeated_text, simhash
from logbeam.llm.queries import read, tokenizer_file
from logbeam.sources.workspace import stored_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language and label those that had none; texts without letters go."""
    found = language_id.identify_languages(docs).filter(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one of the document with the smallest id.

    Rows without an id that are like no document with one are grouped by fingerprint.
    """
    numbered = stored_table(spark, "numbered-documents", docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(spark, numbered, keep=("_row",)).groupBy(
        "component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    first = groups.agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint", "_row"))["_row"].alias("_row"))
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents with nothing else go.

    Where a cut parts a character, what is left of the character goes as well.
    """
    cut = repeated_text.without_repeats(docs, as_text=True).filter("n_bytes > n_removed")
    return cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source by its weight; a document that is taken twice has two rows."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 4096 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated text", unrepeated_text),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each one's result stored for the next."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored_table(spark, name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
