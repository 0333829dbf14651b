"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from teleflow.llm import divergence, licences, lines, near_duplicates, packing, pieces, quality, secrets, token_counts, urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and symbol counts per document, and whether it is kept."""
    documents = table(spark, folder, "documents")
    model = quality.train_line_model(documents, table(spark, folder, "labels"))
    return quality.quality_report(documents, model)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds 2048 tokens."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


#: Hosts and starts of paths, and what they say about a page.
PAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return urls.filter_urls(table(spark, folder, "pages"), rules)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of passwords, keys and linked credential parts in every document."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the group of near copies each belongs to."""
    return near_duplicates.similar_documents(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere, exactly or nearly."""
    return lines.deduplicate_lines(table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families named in every document, and the lines that name them."""
    documents = table(spark, folder, "documents")
    return licences.find_licences(documents, licences.train_licence_model(documents))


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    return pieces.encode_documents(table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"), decoded=True)


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabulary of each source departs from the others of its language."""
    return divergence.source_divergence(table(spark, folder, "documents"))
