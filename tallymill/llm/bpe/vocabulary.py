"""Lookup tables for a byte-level BPE tokenizer, loaded from a JSON file in the `tokenizers` library format."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

DEFAULT_FILE = "byte_bpe_50k.json"


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into a single int64 key."""
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables that tasks use to encode and decode. Size depends only on the tokenizer file (about 1-2 MB)."""

    byte_ids: np.ndarray
    # Row r holds the left, right and merged token ids of the merge with rank r; `ranks` maps `pair_keys` values to r.
    merges: np.ndarray
    ranks: pd.Index
    special_ids: dict[bytes, int]
    token_bytes: pa.Array

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to `DEFAULT_FILE` in the TOKENIZER_DIR directory."""
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        to_latin = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        id_to_bytes = {
            idx: token.translate(to_latin).encode("latin-1", "replace")
            for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: token for token, idx in special_ids.items()}
        token_bytes = pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

        last_merge_rank = np.full(len(token_bytes), -1)
        np.maximum.at(last_merge_rank, merges[:, 2], np.arange(len(merges)))
        if (
            last_merge_rank[merges[:, :2]] >= np.arange(len(merges))[:, np.newaxis]
        ).any():
            raise ValueError(
                "Every merge must come after the merges that make its two parts."
            )
        byte_ids = np.array([vocab[symbol] for symbol in alphabet], np.int32)
        return cls(
            byte_ids,
            merges,
            pd.Index(pair_keys(merges[:, 0], merges[:, 1])),
            special_ids,
            token_bytes,
        )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        symbol if symbol.isprintable() and symbol != " " else next(substitutes)
        for symbol in map(chr, range(256))
    ]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation, affixes or dropout is supported."
        )
