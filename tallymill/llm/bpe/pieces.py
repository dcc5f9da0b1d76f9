"""Vectorised pre-tokenization: split a batch of texts into the pieces within which byte-level BPE merges apply.

A piece is a special token, an English contraction, a run of whitespace, or a run of letters, of digits or of other
characters with an optional leading space. The rules depend only on adjacent characters, so they are applied to all
bytes of a batch as array operations, which is several times faster than a regular expression.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One sample per character class: letter, digit and other visible character. Whitespace takes the next class id.
_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_SAMPLES)
_LOOKAHEAD = 4


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary values, and their start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. Inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_pieces(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize valid UTF-8 texts, returning all pieces in order and the offsets that delimit each text's pieces."""
    content, offsets = flatten_binary(texts)
    special_spans = _find_special_token_spans(content, offsets, special_tokens)
    byte_values = np.append(content, np.zeros(_LOOKAHEAD, np.uint8))
    is_boundary = np.zeros(len(byte_values), bool)
    is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64).ravel()] = True

    is_start = _run_starts(byte_values, is_boundary)
    _mark_contractions(byte_values, is_boundary, is_start)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    starts = np.flatnonzero(is_start[: len(content) + 1])
    return unflatten_binary(content, starts), np.searchsorted(starts, offsets)


def _find_special_token_spans(
    content: np.ndarray, offsets: np.ndarray, tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    if not tokens:
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    return [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(content, start, end)
    ]


def _classify_characters(characters: list[str]) -> np.ndarray:
    """Classify characters with the library's own pre-tokenizer, since Unicode versions differ on newly added letters."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = [
        [len(pre_tokenize(sample + character)) == 1 for sample in _CLASS_SAMPLES]
        + [True]
        for character in characters
    ]
    return np.array([row.index(True) for row in class_matches], np.uint8)


def _run_starts(byte_values: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    ascii_classes = np.resize(
        _classify_characters(list(map(chr, range(128)))), 256
    ).tobytes()
    classes = np.frombuffer(bytearray(byte_values).translate(ascii_classes), np.uint8)

    lead_offsets = np.flatnonzero(byte_values >= 0xC0)
    widths = (
        2 + (byte_values[lead_offsets] >= 0xE0) + (byte_values[lead_offsets] >= 0xF0)
    )
    # Four byte offsets per multi-byte character; shorter characters are padded by repeating their last offset.
    byte_offsets = lead_offsets[:, np.newaxis] + np.minimum(
        np.arange(4), widths[:, np.newaxis] - 1
    )
    unique_chars, inverse = np.unique(
        byte_values[byte_offsets].view(np.uint32).ravel(), return_inverse=True
    )
    classes[byte_offsets] = _classify_characters(
        [value.tobytes().decode(errors="ignore") for value in unique_chars]
    )[inverse, np.newaxis]

    is_whitespace = classes == _WHITESPACE_CLASS
    is_whitespace_end = np.append(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:], False
    )
    is_whitespace_end[lead_offsets], is_whitespace_end[byte_offsets[:, -1]] = (
        is_whitespace_end[byte_offsets[:, -1]],
        False,
    )
    is_start = is_boundary | is_whitespace_end
    is_start[1:] |= (classes[1:] != classes[:-1]) & (byte_values[:-1] != ord(" "))
    return is_start


def _mark_contractions(
    byte_values: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_start & (byte_values == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[
                (byte_values[matches + offset] == byte) & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
