"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, data folder) and returns the documents that go
on, with their columns; the last returns the packed pieces. ``run`` applies
all stages, each one's result written to shared storage before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table, shared_table
from cartwheel.llm.decontamination import remove_contaminated
from cartwheel.llm.near_duplicates import keep_representatives
from cartwheel.llm.packing import pack_sequences, token_pieces
from cartwheel.llm.quality_rules import fit_quality_rules
from cartwheel.llm.queries import POSITIVE_SCORE, tokenizer_file
from cartwheel.llm.secrets import redact_secrets


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules score low."""
    rules = fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return rules.score(docs, score="__score").where(F.col("__score") >= POSITIVE_SCORE).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_representatives(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials; every document stays."""
    clean = redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, token ids included."""
    return pack_sequences(token_pieces(docs, tokenizer_file(), keep_ids=True))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = shared_table(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
