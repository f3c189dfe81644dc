"""The corpus pipeline: clean, thin out and mix documents, then encode them.

Each stage takes (spark, docs, base_dir) and works on what the one before it kept.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.jaccard_join import drop_near_copies
from fanlens.llm.line_dedup import LEAST_WORDS, drop_repeated_lines
from fanlens.llm.mixing import mixed_documents
from fanlens.llm.native_text import word_count
from fanlens.llm.pieces import encode_documents
from fanlens.llm.quality import keep_good
from fanlens.session import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the voting rules find good."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those of which next to nothing is left go."""
    found = drop_repeated_lines(docs)
    return (found.where((F.col("n_dropped") == 0) | (word_count(F.col("text")) >= LEAST_WORDS))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their five-word shingles."""
    return drop_near_copies(docs, words=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixed_documents(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, path).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_copies),
    ("mixing sources to target weights", source_mix),
    ("SentencePiece encoding and decoding", piece_encoding),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's rows are written and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, base_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, base_dir)
