"""The operators over whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.llm.alignment import align_tokenizers
from cashladder.llm.byte_bpe import encode_texts
from cashladder.llm.exact_dedup import exact_duplicates
from cashladder.llm.html_text import extract_text
from cashladder.llm.language_id import identify_languages, learn_languages
from cashladder.llm.licences import scan_licences
from cashladder.llm.lm_scoring import score_documents
from cashladder.llm.nearest import nearest_vectors
from cashladder.llm.ngram_jaccard import ngram_jaccard_components
from cashladder.llm.packing import pack_documents
from cashladder.llm.passages import repeated_passages
from cashladder.llm.toxicity import learn_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int):
    """Whether a document belongs to the given one of ``parts`` equal shares, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 90 % equal sets of three-word sequences."""
    return ngram_jaccard_components(_table(spark, folder, "documents"), ngram=3, percent=90)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by equal text; the newest (largest) id of each group stays."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def licence_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags in every document."""
    return scan_licences(_table(spark, folder, "documents")).drop("expressions")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), keep_ids=False)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return encode_texts(_table(spark, folder, "documents"), keep_ids=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    trees = learn_languages(docs.where(~_held_out(4, 2)))
    return identify_languages(docs, trees).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a language model; a tenth of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    scores = score_documents(docs, ~_held_out(10, 0))
    return scores.select("doc_id", _held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages(_table(spark, folder, "documents")).drop("version")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document."""
    return align_tokenizers(_table(spark, folder, "documents"))[0]


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a third of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = learn_toxicity(docs, _table(spark, folder, "labels").where(~_held_out(3, 1)))
    return score_toxicity(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")
