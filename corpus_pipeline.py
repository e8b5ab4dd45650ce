"""Turns raw documents into token files in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontaminate, jaccard_join, language, mixing, queries
from shopstream.llm.components import stored
from shopstream.session import hand_over_small_batches


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have, or in any if none has a label.

    NULL texts and those without a letter go.
    """
    hand_over_small_batches(spark)
    return docs.filter(language.in_known_language(F.col("text"), F.col("lang"), language.train(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; rows without an id stay."""
    hand_over_small_batches(spark)
    extra = jaccard_join.similar_documents(docs).filter("doc_id != class_id")
    return docs.join(extra.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with the benchmark; rows without an id stay."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    found = decontaminate.find_contamination(docs, benchmark).filter("n_hit > 0")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn, and repeated where too few, so that clean, rough and toxic text reach their shares.

    Rows without an id stay.
    """
    hand_over_small_batches(spark)
    mixed = mixing.mix_documents(docs, queries.text_domains(spark, sf_dir), queries.DOMAIN_WEIGHTS, "clean")
    return mixing.draw_documents(docs, mixed)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in binary shards, summarised per document."""
    return queries.store_tokens(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("domain mix", mix_domains),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet before the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
