"""Entry functions of the corpus operators: each takes a session and the folder of source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table
from cartwheel.llm.decontamination import contamination
from cartwheel.llm.manifest import folded, merkle_manifest, proof_digest, row_digest
from cartwheel.llm.near_duplicates import near_duplicate_classes
from cartwheel.llm.packing import pack_sequences, token_pieces
from cartwheel.llm.page_text import main_text
from cartwheel.llm.quality_rules import fit_quality_rules
from cartwheel.llm.repeated_text import remove_repeated_text
from cartwheel.llm.secrets import KINDS, spans_by_document
from cartwheel.llm.shingle_join import similar_components
from cartwheel.llm.toxicity import fit_toxicity, score_toxicity
from cartwheel.llm.vector_search import nearest_neighbours
from cartwheel.llm.whitening import whiten

# A document counts as positive from this score on.
POSITIVE_SCORE = 0.3


def fold(column: str, folds: int):
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside fold 0 of 5."""
    docs = read_table(spark, data_dir, "documents")
    rules = fit_quality_rules(docs, read_table(spark, data_dir, "labels"), keep=fold("doc_id", 5) != 0)
    return rules.score(docs.select("doc_id", "text")).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= POSITIVE_SCORE).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words and items of benchmark windows found in it."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = spans_by_document(read_table(spark, data_dir, "documents"))
    names = F.array(*(F.lit(kind) for kind in KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return pack_sequences(token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file()))


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside fold 2 of 4."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), keep=fold("doc_id", 4) != 2)
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= POSITIVE_SCORE).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector by inner product."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), every=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left without byte strings that stood earlier in the corpus."""
    left = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and proof of every document, with a trial: texts of about half of them lose their line breaks.

    Where a text had none, the document still verifies.
    """
    docs = read_table(spark, data_dir, "documents")
    digest = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    altered = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(altered).alias("altered"))
    before, after = F.col("before"), F.col("after")
    return (
        merkle_manifest(leaves, "source", "doc_id", "leaf")
        .withColumn("folded_root", folded(F.col("altered"), before, after))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            proof_digest(before, after).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main components of all vectors, whitened, one row per vector and component.

    Entries are first made whole numbers in steps of 1/64, so that sums are exact.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    found = whiten(vectors.where(finite).select("vec_id", steps.alias("steps")), "steps")
    if found is None:
        schema = (
            "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
            "identity_error double"
        )
        return spark.createDataFrame([], schema)
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(found.explained).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document under links between texts that share 80% of their word shingles."""
    return similar_components(read_table(spark, data_dir, "documents"))
