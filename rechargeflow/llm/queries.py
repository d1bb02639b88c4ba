"""The corpus jobs with their production settings, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm import chat, compression, decontaminate, language, licenses, manifest, phrases, pieces, quality, secrets, simhash, substrings, vectors


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash of 4-word shingles differs in at most 4 bits."""
    return simhash.simhash_groups(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of equal label with a cosine of 0.98 or more."""
    return vectors.near_vectors(table(spark, tables_dir, "embeddings"), min_cosine=0.98)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    return language.identify_languages(table(spark, tables_dir, "documents"), folds=5, held_out_fold=0)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passwords, access keys and encoded keys in all documents."""
    return secrets.find_secrets(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that hold at least 0.8 of a benchmark item's 5-word shingles."""
    return decontaminate.find_contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), shingle_words=5, min_containment=0.8)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document by PPM and by word counts, holding out a seventh of the documents from training."""
    return compression.score_documents(table(spark, tables_dir, "documents"), folds=7, held_out_fold=2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once out of all documents."""
    return substrings.remove_repeated_strings(table(spark, tables_dir, "documents"), length=200)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade each document and select the good ones: toxic texts are the lowest grade, then poor ones, then good ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality") + 1)
    return quality.grade_documents(docs, quality.train_quality_model(docs, labels.select("doc_id", grade.alias("grade"))), select_from=2)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licence notices in all documents."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def piece_table(folder: str | None = None) -> pieces.PieceTable:
    """The pieces of ``piece_bpe_32k.model`` in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return pieces.PieceTable.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents as SentencePiece pieces and check that decoding restores them."""
    return pieces.encode_documents(table(spark, tables_dir, "documents"), piece_table())


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the 2,000 phrases of 2 or 3 words per language whose words belong together most."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"), max_words=3, min_count=10, min_share=50, top=2000)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and sum up what can be read back from the formatted text."""
    done = chat.format_branches(chat.thread_turns(conversations), branches=1)
    texts = F.transform(chat.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = done.select(
        F.col("tree").alias("conv_id"), texts.alias("turns"), chat.read_trained(F.col("segments")).alias("trained"), F.char_length("formatted").alias("length")
    )
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), F.col("length").cast("long").alias("formatted_chars"),
    )


def verified_manifest(documents: DataFrame) -> DataFrame:
    """Build the manifest of ``documents`` by source, and check each ``received_text`` against the proof of the original."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = documents.select(
        "doc_id", "source", manifest.record_digest(*fields, "text").alias("own"), manifest.record_digest(*fields, "received_text").alias("received")
    )
    found = manifest.merkle_manifest(rows, group="source", order="doc_id", leaf="own", keep=["doc_id", "received"])
    found = found.withColumn("folded_root", manifest.fold_proof(F.col("received"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
