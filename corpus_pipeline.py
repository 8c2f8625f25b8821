"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, regardless of their names.

All stages accept arbitrary rows and return empty output for empty input. Null and empty texts fail
the quality rules, are never treated as duplicates, contain no secrets, are not sampled into the
mix, and pack to a single end token. A null source is treated as a separate source, and a row with
a null id is kept unless it duplicates another. Only deduplication collapses duplicate rows. Long
texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.llm.credentials import redact_secrets
from filmstrata.llm.minhash import drop_near_duplicates
from filmstrata.llm.mixing import mix_documents, round_robin_weights
from filmstrata.llm.packing import pack_documents
from filmstrata.llm.quality import filter_by_quality
from filmstrata.llm.queries import SOURCE_WEIGHTS
from filmstrata.sources.tables import read_table
from filmstrata.workspace import keeps_only_its_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-content documents, and strip boilerplate from the rest."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with 80% shingle overlap, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact owner credentials and copied examples with separate masks, keeping every document."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words."""
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into token sequences with power-of-two lengths."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back by the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_its_result(stage)(spark, docs, sf_dir)
    return docs
