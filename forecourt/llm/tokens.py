"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library.

Plain byte-level BPE tokenizers run on ``tiktoken``, which produces the same IDs from the same file about
five times as fast. Other tokenizers, and texts that ``tiktoken`` fails to encode, fall back to ``tokenizers``.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only applies the standard split pattern and byte merges in token ID order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    special_ids = {token["id"] for token in config["added_tokens"]}
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ["single_word", "lstrip", "rstrip"]
        )
        and merged_ids == sorted(set(merged_ids))
        and len(set(model["vocab"].values()) - special_ids) == 256 + len(merged_ids)
    )


def _byte_ranks(
    vocabulary: dict[str, int], special_tokens: dict[str, int]
) -> dict[bytes, int]:
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = {256 + offset: byte for offset, byte in enumerate(non_printable)}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in special_tokens
    }


class Encoder:
    """Encodes text without adding special tokens. Stores the tokenizer definition, so executors don't need the file."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = (
            _byte_ranks(config["model"]["vocab"], self._special)
            if _is_plain_byte_bpe(config)
            else None
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def __call__(self, text: str) -> np.ndarray:
        if self._ranks is None:
            return self._encode_generally(text)
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype(
                TOKEN_ID_DTYPE, copy=False
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive whitespace characters.
            return self._encode_generally(text)
