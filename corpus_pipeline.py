"""From raw documents to training data: each stage filters or rewrites what the one before it kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last
return the columns of ``documents``. Rows with equal doc_ids are decided on together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm import decontaminate, language, pieces, secrets, simhash
from rechargeflow.llm.queries import piece_table, table
from rechargeflow.llm.storage import stored


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among ``ids``; those with a null doc_id stay."""
    gone = ids.select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, least_score: float = 0.5) -> DataFrame:
    """Drop texts without letters, and those of which no language is more likely than all others together."""
    model = language.train_language_model(docs)
    named = language.predict_language(docs.select("doc_id", "text"), model)
    return without(docs, named.where((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < least_score)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group."""
    groups = simhash.simhash_groups(docs, shingle_words=4, max_bits=4)
    return without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, decontaminate.find_contained_items(docs, table(spark, tables_dir, "benchmark"), shingle_words=5, min_containment=0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts for training."""
    return pieces.encode_documents(docs, piece_table())


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it has written."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
