"""Detect credentials and use ownership counts to distinguish them from widely copied examples.

Regex rules and an entropy check generate candidates, whose hashes are then counted across the
corpus. A value shared by many owners and repositories is a documentation example or a public
checksum, while a random-looking value with few owners may well be live. The scan tasks emit only
hashes, never the raw values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from filmstrata.llm.batches import explode_batch, split_batches
from filmstrata.llm.corpus import (
    null_safe_key,
    build_keyed_texts,
    restore_original_rows,
    original_text,
)
from filmstrata.operators.skew import with_group_totals
from filmstrata.workspace import materialize


class SecretRule(NamedTuple):
    """A detection rule. The secret value is the last capture group, or the full match if none.

    Matches of a ``certain`` rule are always reported. Other matches are reported only if they
    are classified as live and are not already covered by matches of earlier rules.
    """

    kind: str
    pattern: str
    min_length: int = 0
    certain: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        certain=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    SecretRule("hex", r"[0-9a-f]{32,}", certain=True),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]{40,})",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]{8,})@"),
    SecretRule("bearer", r"Bearer +([A-Za-z0-9+/_.~=-]{20,})"),
    SecretRule(
        "vendor",
        r"\b(?:gh[opsur]_|glpat-|xox[abprs]-|sk[_-]|AIza|eyJ)[A-Za-z0-9_.-]{19,}\w",
    ),
    SecretRule("random", r"[A-Za-z0-9+_]{24,}={0,2}"),
)
CERTAIN_KINDS = tuple(rule.kind for rule in RULES if rule.certain)

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your|xxxx", re.IGNORECASE
)
_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
        "value_end": pa.int32(),
        "value_hash": pa.string(),
        "looks_random": pa.bool_(),
    }
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and the thresholds for classifying a value as an example.

    By default, each source is an owner and each of its documents is a repository. Null counts as
    a single owner, and as a single repository within an owner.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``findings``, sorted by start, then rule order.

    A finding has ``kind``, the code point offsets ``start, end, value_start, value_end`` (ends
    exclusive), ``value_hash, n_owners, n_repositories`` and a ``verdict``: ``example`` if widely
    shared, else ``live`` if the value looks random, else ``weak``. Null and empty texts have no
    findings. Duplicate rows get the same findings and count as one repository. Texts of any
    length are scanned in full, other columns are ignored, and empty input returns no rows.
    """
    return _add_findings(docs, ownership).select("doc_id", "findings")


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    verdicts: Sequence[str] = ("live", "weak", "example"),
    mask: str = "[REDACTED]",
    example_mask: str = "[EXAMPLE]",
) -> DataFrame:
    """Return all rows, replacing secret values whose verdict is in ``verdicts`` with ``mask``.

    Widely copied values get ``example_mask`` instead: they most likely come from documentation,
    but a leaked secret can spread just as widely. Overlapping values share the first value's mask.
    Rows without a matching finding are unchanged.
    """

    def to_span(finding: Column) -> Column:
        span_mask = when(finding["verdict"] == "example", example_mask).otherwise(mask)
        start = finding["value_start"]
        end = finding["value_end"]
        return struct(start.alias("start"), end.alias("end"), span_mask.alias("mask"))

    spans = transform(
        F.filter("findings", lambda f: f["verdict"].isin(*verdicts)), to_span
    )

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _mask_spans(text, row_spans) for text, row_spans in rows],
            pa.string(),
        )

    spans_df = _add_findings(docs, ownership).withColumn("spans", sort_array(spans))
    # Only send texts that need redaction to the Python UDF.
    return restore_original_rows(
        spans_df, mask_texts(when(size("spans") > 0, original_text()), "spans")
    )


def format_spans(findings: Column) -> Column:
    """Format findings as a comma-separated list of ``kind:start:end``."""
    spans = transform(
        findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return array_join(spans, ",")


def looks_random(value: str) -> bool:
    """Return whether a value mixes letters and digits, has high entropy and is not a placeholder."""
    if (
        _PLACEHOLDER_PATTERN.search(value)
        or len(re.findall(r"[A-Za-z]\d|\d[A-Za-z]", value)) < 2
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= 0.7 * math.log2(min(len(value), 16))


def _add_findings(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    texts = build_keyed_texts(
        docs,
        owner=null_safe_key(col(ownership.owner)),
        repository=null_safe_key(col(ownership.repository)),
    )
    candidates = texts.select("row_key", "owner", "repository", "text").mapInArrow(
        _scan,
        "row_key string, owner string, repository string, kind string, start int, end int,"
        " value_start int, value_end int, value_hash string, looks_random boolean",
    )
    ownership_counts = {
        "n_owners": count_distinct("owner"),
        "n_repositories": count_distinct("owner", "repository"),
    }
    candidates_with_counts = with_group_totals(
        materialize(candidates), ["value_hash"], ownership_counts
    )

    is_example = (col("n_owners") >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, "example").when(col("looks_random"), "live").otherwise("weak")
    )
    finding = struct(
        "start",
        array_position(lit([rule.kind for rule in RULES]), col("kind")).alias(
            "rule_no"
        ),
        *["kind", "end", "value_start", "value_end", "value_hash", *ownership_counts],
        verdict.alias("verdict"),
    )
    findings = materialize(
        candidates_with_counts.filter(
            col("kind").isin(*CERTAIN_KINDS) | (verdict == "live")
        )
        .groupBy("row_key")
        .agg(sort_array(collect_set(finding)).alias("findings"))
    )
    joined_df = texts.join(findings, "row_key", "left")
    return joined_df.withColumn("findings", coalesce("findings", array()))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract candidate secrets, prefiltering texts per rule with Arrow's linear-time regex engine."""
    for batch in split_batches(batches, size=2**23):
        texts = batch["text"]
        hits = [
            pc.match_substring_regex(texts, rule.pattern).to_pylist() for rule in RULES
        ]
        candidates = [
            (
                _find_candidates(text.as_py(), list(compress(RULES, matched)))
                if any(matched)
                else []
            )
            for text, *matched in zip(texts, *hits)
        ]
        yield explode_batch(batch.drop_columns("text"), candidates, _CANDIDATE_TYPE)


def _find_candidates(text: str, rules: Sequence[SecretRule]) -> list[tuple]:
    candidates, covered = [], bytearray(len(text))
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start < rule.min_length:
                continue
            value = text[start:end]
            is_random = looks_random(value)
            if rule.certain or (is_random and 0 in covered[start:end]):
                digest = hashlib.sha256(value.encode()).hexdigest()
                candidates.append(
                    (rule.kind, *match.span(), start, end, digest, is_random)
                )
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    return candidates


def _mask_spans(text: str, spans: Sequence[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], span["mask"]]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
