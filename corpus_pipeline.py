"""Prepares a corpus for training in stages, each on what the one before it kept.

Every stage takes (spark, docs, folder), where `docs` has the columns of the
folder's documents table, and returns a table of the same columns. Only the last
one returns training sequences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import queries
from turnstile.llm.components import stored
from turnstile.llm.decontamination import drop_contaminated
from turnstile.llm.jaccard_join import drop_similar
from turnstile.llm.language_id import fit, identify
from turnstile.llm.line_dedup import drop_repeated_lines
from turnstile.llm.packing import pack_documents
from turnstile.session import small_batches


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose texts have letters; only texts that are null or have no letters go.

    The network gives every text with letters one of the languages it knows, however
    unsure it is, so texts in other languages stay too. If no document has both a
    language and letters, there is no network, and all texts with letters stay.
    """
    net = fit(docs.select("text", "lang"))
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs.select("text", F.struct("*").alias("row")), net)
    return found.where("lang_pred <> 'und'").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines of 60 characters or more that came before in the corpus; documents that have no other lines go."""
    return drop_repeated_lines(docs)


def remove_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return drop_similar(docs, width=5, percent=80)


def remove_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"), queries.SEQUENCE_LENGTH)


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("similar documents", remove_similar_documents),
    ("benchmark passages", remove_contaminated_documents),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is stored before the next one reads it."""
    docs = queries.table(spark, folder, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, folder), "corpus")
    return docs
