"""Named corpus jobs: each applies one operator to its whole table with its production settings.

Every function takes the session and a folder that holds the input tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formulary.llm import collocations, decontaminate, licences, passages, prefix_trie, quality_model, quality_rules, segmentation, shingle_join, simhash, toxicity, warc
from formulary.llm import training_order as order
from formulary.llm.storage import table
from formulary.session import fresh_subdir


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Base counts, language distances and verdict of every document."""
    return quality_rules.judge_quality(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages."""
    return decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that also stand in other documents."""
    return passages.find_repeated_passages(table(spark, root, "documents"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from those marked as good."""
    return quality_model.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def document_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents."""
    return licences.scan_licences(table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives to a new shared folder and list the records read back."""
    folder = fresh_subdir(spark, "archives")
    manifest = warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, write them in training order to a new shared folder, and list every slot."""
    sequences = order.packed_sequences(table(spark, root, "documents"), order.tokenizer_file("byte_bpe_50k.tiktoken"))
    return order.write_in_order(sequences, fresh_subdir(spark, "tokens"), key=20_240_601)


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two distinct random segmentations of every document."""
    return segmentation.encode_samples(table(spark, root, "documents"), order.tokenizer_file("piece_bpe_32k.model"))


def conversation_prefix_trie(spark: SparkSession, root: str) -> DataFrame:
    """Trie of all conversations' openings, which neighbours in groups of five ids partly share."""
    return prefix_trie.prefix_trie(table(spark, root, "conversations"), group_size=5)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two to four words in each language of the documents."""
    return collocations.collocations(table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by nearly equal sets of four-word shingles."""
    return shingle_join.similar_documents(table(spark, root, "documents"))
