"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of input tables.  ``run`` stores what a stage returns and hands it to the
next one, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.llm.exact_dedup import distinct_texts
from cashladder.llm.language_id import UNKNOWN, language_of, learn_languages
from cashladder.llm.ngram_jaccard import ngram_jaccard_components
from cashladder.llm.packing import pack_documents
from cashladder.llm.passages import repeated_passages, without_passages
from cashladder.llm.tables import sent, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; texts without any letter go."""
    trees = learn_languages(docs)
    return docs.where(F.col("text").isNotNull()).where(language_of(trees, F.col("text")) != UNKNOWN) if trees.languages else docs


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return distinct_texts(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences.

    A row is known by a hash of its id and text, so rows that share an id, or have none, are judged each by its own text.
    """
    row = F.xxhash64("doc_id", "text")
    groups = ngram_jaccard_components(docs.select(row.alias("row"), "text"), id_col="row", ngram=5, percent=80)
    copies = sent(groups.where("row <> component_id").select(F.col("row").alias("copy__row")).distinct(), "similar")
    return docs.join(copies, row == F.col("copy__row"), "left_anti").select(docs.columns)


def first_of_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document has are cut out; documents of which nothing is left go."""
    cut = without_passages(docs, repeated_passages(docs)).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids and their places in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact_copies", one_of_equal),
    ("similar_texts", one_of_similar),
    ("shared_passages", first_of_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
