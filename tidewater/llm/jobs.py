"""The operators applied to a folder of stored tables.

Each job takes a session and the folder that holds ``documents``, ``labels`` and
``embeddings``, works on every row and whole texts, and returns one row per
document, piece or neighbour with counts and digests to compare runs by.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import main_text, mixing, near_duplicates, neighbours, packing, personal_data, quality_classifier, quality_rules, secrets, token_alignment
from tidewater.llm.spans import count_of, written
from tidewater.llm.token_counts import count_tokens, read_pieces, vocabulary_path
from tidewater.sources.tables import read_table


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, n_tokens``: greedy word-piece counts for budgeting."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, read_pieces(vocabulary_path())).select("doc_id", "tokens.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it resembles the trusted ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = quality_rules.trusted_documents(read_table(spark, folder, "labels"))
    return quality_rules.judge_quality(docs, trusted).select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")))


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        "doc_id", *(count_of(F.col(spans), k).alias(f"n_{k}") for k in kinds),
        F.sha2(written(F.col(spans), kinds), 256).alias("base_sha256"), written(F.col(spans)).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by known form and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(secrets.find_secrets(docs), "secrets.spans", secrets.BASE_KINDS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by known form and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(personal_data.find_personal_data(docs), "personal.spans", personal_data.BASE_KINDS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicates."""
    groups = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def byte_level_tokenizer() -> str:
    """The definition of the byte-level tokenizer in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packed(docs: DataFrame) -> DataFrame:
    """The documents' pieces in sequences of 1024 tokens."""
    definition = docs.sparkSession.sparkContext.broadcast(byte_level_tokenizer())
    return packing.pack_documents(docs, lambda: packing.byte_level_tokens(definition.value))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return packed(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, bad, kept``: which documents look like junk or toxic text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_classifier.classify_quality(docs, read_table(spark, folder, "labels")).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes of every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def both_tokenizers(spark: SparkSession) -> Callable[[], tuple[token_alignment.Split, token_alignment.Split]]:
    """The byte-level and the SentencePiece tokenizer in ``TOKENIZER_DIR``, sent to every task."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        files = spark.sparkContext.broadcast((byte_level_tokenizer(), f.read()))
    return lambda: (token_alignment.byte_level_split(files.value[0]), token_alignment.piece_split(files.value[1]))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers split every document, and how usual their pairs of tokens are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_alignment.align_tokenizers(docs, both_tokenizers(spark)).select("doc_id", "alignment.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what the site puts around it."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "main.*")
