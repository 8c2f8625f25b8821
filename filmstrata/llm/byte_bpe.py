"""Encode text with a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The regex that byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fewer than two words in this many characters suggests a long pre-token, which slows tiktoken down.
_LONG_PRETOKEN_LENGTH = 500


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve ``name`` against the ``TOKENIZER_DIR`` directory, unless it is already absolute."""
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(os.environ["TOKENIZER_DIR"], name)
    )


class ByteBpeTokenizer:
    """Tokenizer that produces the same ids as ``tokenizers``, treating special tokens as plain text.

    For plain byte-level BPE with ids in merge order, ``tiktoken`` computes the same ids several
    times faster, so it is used for all texts except those with very long pre-tokens.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._general = None
        ranks = _merge_ranks(json.loads(tokenizer_json))
        self._fast = ranks and tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text as a uint32 array."""
        if self._fast and not _has_long_pretoken(text):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = True
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, dtype=np.uint32
        )


def _has_long_pretoken(text: str) -> bool:
    starts = range(0, len(text) - _LONG_PRETOKEN_LENGTH, 2 * _LONG_PRETOKEN_LENGTH)
    return any(
        len(text[start : start + _LONG_PRETOKEN_LENGTH].split(maxsplit=1)) < 2
        for start in starts
    )


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if the ids cannot serve as merge ranks."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]

    # Printable bytes map to their own code points; the rest map to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(zip(printable, printable)) | dict(
        enumerate(non_printable, start=256)
    )
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if ids != sorted(set(ids)) or not all(token in model["vocab"] for token in tokens):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
