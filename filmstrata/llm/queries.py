"""Corpus jobs that each process the full ``documents`` or ``pages`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from filmstrata.llm import (
    credentials,
    html_text,
    language_model,
    minhash,
    mixing,
    packing,
    passages,
    quality,
    spotsigs,
    token_counts,
)
from filmstrata.sources.tables import read_table

# Weights assigned round-robin to the sources in the standard mix.
SOURCE_WEIGHTS = (5, 2, 1)


def html_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words copied from earlier documents, allowing for edits."""
    return passages.to_repeated_spans(
        passages.find_passages(_read_documents(spark, data_dir))
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 85% of their five-word shingles, and keep one per cluster."""
    return minhash.find_near_duplicates(
        _read_documents(spark, data_dir), minhash.MinHash(min_percent=85)
    )


def spot_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by the content words that follow its stop words."""
    return spotsigs.compute_fingerprints(_read_documents(spark, data_dir))


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least half of their spot signatures, such as reprints."""
    return spotsigs.cluster_similar_documents(_read_documents(spark, data_dir))


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and content left after boilerplate removal."""
    return quality.evaluate_documents(_read_documents(spark, data_dir)).drop(
        "cleaned_text"
    )


def secret_ownership_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, and count those classified as live or as examples."""
    secrets = credentials.find_secrets(_read_documents(spark, data_dir))

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    high_confidence_spans = credentials.format_spans(
        filter_findings("kind", *credentials.CERTAIN_KINDS)
    )
    return secrets.select(
        "doc_id",
        *[count_findings("kind", kind) for kind in credentials.CERTAIN_KINDS],
        sha2(high_confidence_spans, 256).alias("base_sha256"),
        credentials.format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into unpadded sequences of up to 1,024 tokens, each with a checksum."""
    return packing.pack_documents(_read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch_no",
    )


def bloom_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on 90% of them, split by id hash.

    Documents with a null id are held out.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    scores = language_model.score_documents(
        docs, language_model.train_model(docs.filter(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    weighting = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(_read_documents(spark, data_dir), weighting).drop("row_key")


def unigram_token_counts(
    spark: SparkSession,
    data_dir: str,
    model: str = "piece_bpe_32k.model",
    ranked: bool = True,
) -> DataFrame:
    """Count each document's tokens under the best unigram segmentation for a model's vocabulary.

    ``ranked`` treats the model's scores as merge ranks; set it to False for a unigram model.
    """
    vocabulary = token_counts.Vocabulary.from_sentencepiece(model)
    if ranked:
        vocabulary = vocabulary.with_zipf_scores()
    return token_counts.count_tokens(_read_documents(spark, data_dir), vocabulary)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
