from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmstrata.llm.byte_bpe import ByteBpeTokenizer, resolve_tokenizer_path
from filmstrata.llm.packing import pack_documents, decompose_length, write_buckets
from filmstrata.llm.queries import power_of_two_packing
from tests.llm.texts import (
    documents,
    read_table_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, physical_plan

TOKENIZER_JSON = resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = ByteBpeTokenizer(TOKENIZER_JSON)
TOKENIZER.encode_special_tokens = True
TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "the", "12", " " * 600]
)


def reference_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(TEXT_FRAGMENTS | st.text(max_size=5), max_size=12).map("".join))
def test_token_ids_match_tokenizers_library(text):
    assert ENCODER.encode(text).tolist() == reference_token_ids(text)


def test_other_tokenizer_types_fall_back_to_library():
    tokenizer_json = resolve_tokenizer_path("word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert ByteBpeTokenizer(tokenizer_json).encode("Two  Words").tolist() == expected


def test_decomposes_length_into_powers_of_two():
    assert decompose_length(2 * 1024 + 512 + 5, 1024) == [1024, 1024, 512, 4, 1]
    assert (decompose_length(1024, 1024), decompose_length(1, 1024)) == ([1024], [1])


def test_packs_each_sample_token_into_exactly_one_sequence(spark):
    packed = (
        power_of_two_packing(spark, data_dir("sf0.001"))
        .orderBy("doc_id", "start")
        .collect()
    )
    tokens_by_doc = {
        row["doc_id"]: [*reference_token_ids(row["text"]), 0]
        for row in read_table_rows(scale="sf0.001")
    }
    packed_counts = Counter()
    for chunk in packed:
        token_ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens, chunk.offset) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
            0,
        )
        assert chunk.length.bit_count() == 1 and chunk.length <= 1024
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_case_rows_round_trip_and_buckets_form_full_batches(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    write_buckets(
        pack_documents(docs, max_length=64, batch_tokens=256), f"{tmp_path}/out"
    )
    packed = spark.read.parquet(f"{tmp_path}/out").orderBy("sequence_id").collect()

    assert [chunk.sequence_id for chunk in packed] == list(range(len(packed)))
    assert [chunk.length for chunk in packed] == sorted(
        (c.length for c in packed), reverse=True
    )
    packed_tokens = Counter()
    batches_by_length = defaultdict(list)
    for chunk in packed:
        indexed_tokens = enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), start=chunk.start
        )
        packed_tokens.update(
            (chunk.doc_id, position, token) for position, token in indexed_tokens
        )
        batches_by_length[chunk.length].append(chunk.batch_no)
    assert packed_tokens == Counter(
        (doc_id, position, token)
        for doc_id, text, _ in edge_case_rows()
        for position, token in enumerate([*reference_token_ids(text), 0])
    )
    for length, batch_numbers in batches_by_length.items():
        assert batch_numbers == [i * length // 256 for i in range(len(batch_numbers))]


def test_packing_avoids_shuffle_and_handles_empty_input(spark):
    plan = physical_plan(pack_documents(documents(spark, edge_case_rows()[:5])))
    assert "BroadcastHashJoin [task" in plan and "hashpartitioning" not in plan
    assert pack_documents(documents(spark, [])).isEmpty()


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), max_length=1000)
