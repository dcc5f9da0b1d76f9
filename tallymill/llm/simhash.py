"""Hash word shingles and combine the hashes into SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, lower, lpad
from xxhash import xxh64_intdigest

BITS = 64

_SEED = 42
_SIGNS_OF_BYTE = (
    2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, np.newaxis], axis=1) - 1
)
_BYTE_LANES = 256 * np.arange(8, dtype=np.uint16)


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of every `shingle_size` consecutive words, space-joined and ASCII-lowercased.

    Words are split on ASCII whitespace. Text with too few words yields one shingle, or none if it has no words.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")


def compute_simhash(hashes: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Return the SimHash as a signed long. A bit is set if a strict weighted majority of the hashes have it set."""
    bin_indices = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_LANES).ravel()
    byte_weights = np.bincount(
        bin_indices,
        None if weights is None else np.repeat(weights, 8),
        minlength=8 * 256,
    )
    bit_scores = byte_weights.reshape(8, 256) @ _SIGNS_OF_BYTE
    return int.from_bytes(np.packbits(bit_scores > 0).tobytes(), "little", signed=True)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))
