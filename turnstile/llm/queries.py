"""The corpus operators applied to whole tables of a folder, with the settings used for training data.

Each function takes (spark, folder), where `folder` holds the tables as `<name>.parquet`.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    merkle,
    packing,
    pair_counts,
    personal_data,
    quality_rules,
    token_counts,
    toxicity,
)

SEQUENCE_LENGTH = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.packed_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), SEQUENCE_LENGTH)
    return packed.withColumn("length", F.col("length").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten or more consecutive words of a benchmark item."""
    return decontamination.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.document_token_counts(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), SEQUENCE_LENGTH)


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"), width=4, percent=85)


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), cosine=0.98)


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the lines that repeat an earlier line of the corpus, exactly or but for a few edits."""
    docs = table(spark, folder, "documents")
    repeated = line_dedup.repeated_lines(docs, edits=2).withColumnRenamed("doc_id", "id")
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    joined = lines.join(repeated, F.col("doc_id") == F.col("id"), "left")
    return joined.select("doc_id", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated_lines"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them; the rest is held out to measure accuracy."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out)
    found = language_id.identify(docs, language_id.fit(docs.where("not held_out").select("text", "lang")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return personal_data.personal_data_digests(docs, personal_data.fit(docs))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, then that it is toxic, and the decision on the latter."""
    docs, categories = table(spark, folder, "documents").select("doc_id", "text"), ["quality", "toxic"]
    found = toxicity.score(docs, toxicity.fit(docs, table(spark, folder, "labels"), categories), categories)
    chances = [F.col(c).alias(f"{c}_chance") for c in categories]
    return found.select("doc_id", *chances, (F.col("toxic") >= 0.5).alias("toxic"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the dataset's Merkle manifest, with a check of its proof.

    To show that the proofs notice changes, a fifth of the documents is checked
    with a text whose capital letters A to Z became small.
    """
    docs = table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    digests = docs.select(
        "doc_id",
        "source",
        merkle.row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(altered, merkle.row_digest(*fields, F.translate("text", capitals, capitals.lower()))).alias("changed"),
    ).withColumn("claimed", F.coalesce("changed", "leaf"))
    proofs = merkle.build_manifest(digests.drop("changed"), "source", ["doc_id"], "leaf").proofs("claimed")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", verified)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts on each document's text, and whether it is worth keeping.

    Texts of fewer than 50 words, or with more than half of their words in repeated
    runs, fail at once; the others fail by the rules with certified cutoffs.
    """
    good = table(spark, folder, "labels").where("quality = 1")
    judged = quality_rules.judge_documents(table(spark, folder, "documents"), good)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*counts, failed.alias("base_failed"), (~failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer go together in each document."""
    tokenizers = pair_counts.Tokenizers.read(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    return pair_counts.align_documents(table(spark, folder, "documents").select("doc_id", "text"), tokenizers)
