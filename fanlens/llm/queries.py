"""Corpus jobs over a folder of tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm import fingerprints as sketches
from fanlens.llm import languages, mixing, packing, quality
from fanlens.llm import pieces
from fanlens.llm.decontamination import find_items
from fanlens.llm.filter_audit import audit_documents
from fanlens.llm.jaccard_join import jaccard_components
from fanlens.llm.line_dedup import drop_repeated_lines
from fanlens.llm.ranked_search import rank_documents
from fanlens.llm.suffix_dedup import remove_repeated_bytes
from fanlens.session import cut_lineage
from fanlens.sources.raw import table_path


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold-scaled sketches of every document and of an edited version, compared with the next one."""
    return sketches.fingerprint_with_edits(_documents(spark, base_dir))


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(_documents(spark, base_dir), path, keep=False)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    docs = _documents(spark, base_dir).select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, base_dir).select("doc_id", "text", "lang")
    model = languages.fit(docs.where(~languages.held_out(F.col("doc_id"))))
    found = languages.predict(docs, model)
    return found.select("doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "shares")


def quality_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the rules that vote on them."""
    measured = cut_lineage(quality.with_measures(_documents(spark, base_dir).select("doc_id", "text")).drop("text"),
                           "quality-measures")
    return quality.judge(measured, quality.fit(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return jaccard_components(_documents(spark, base_dir))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    return remove_repeated_bytes(_documents(spark, base_dir))


def packed_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed rows of token ids of the byte-level vocabulary in TOKENIZER_DIR."""
    return packing.packed_rows(_documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = find_items(_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
    hit = F.aggregate(F.zip_with("ends", "starts", lambda end, start: end - start), F.lit(0).cast("bigint"),
                      lambda total, size: total + size)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("starts") > 0).alias("contaminated"), "starts", "ends")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order of applying them."""
    return audit_documents(_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "labels")))


def benchmark_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, by ranked lexical search."""
    return rank_documents(_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
