"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (chat, decontaminate, exact_dedup, html_text, jaccard_join, language, license_scan, mixing,
                            quality, token_store)
from shopstream.session import hand_over_small_batches, new_run_dir

#: Score from which a document counts as good.
GOOD_FROM = 0.3
#: The id that ends each document in the token store.
END_ID = 2
#: Shares of all tokens by kind of text.
DOMAIN_WEIGHTS = {"clean": 0.93, "rough": 0.06, "toxic": 0.01}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.license_report(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model that has not seen a fifth of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.train(docs, labels.filter(_fold(5) != 0).select("doc_id", F.col("quality").alias("label")))
    return (docs.select("doc_id", (_fold(5) == 0).alias("held_out"),
                        quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rates that bring clean, rough and toxic text to their shares of the tokens."""
    return mixing.mix_documents(read_table(spark, folder, "documents"), text_domains(spark, folder), DOMAIN_WEIGHTS,
                                "clean").drop("times")


def text_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The domain of each labelled document: toxic, else rough for low quality, else clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(
        F.col("quality") == 1, "clean")
    return read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that has not seen a quarter of them."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.filter(_fold(4) != 2))
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                        language.identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (read_table(spark, folder, "pages")
            .select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, of which the one with the largest id stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to the shared folder and read back."""
    return store_tokens(read_table(spark, folder, "documents"))


def store_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new token store in the shared folder and summarise it."""
    hand_over_small_batches(docs.sparkSession)
    path = new_run_dir(docs.sparkSession, "tokens")
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)
    return token_store.token_summary(docs.sparkSession, path)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as seen by each of its speakers."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination_report(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))
