"""Encode documents to token ids and decode them, matching the output of the `tokenizers` library.

Ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
No special tokens are added, but any that appear literally in the text are encoded as their ids.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)

from tallymill.llm.batches import slice_texts
from tallymill.llm.bpe.pair_index import merge_pieces
from tallymill.llm.bpe.pieces import unflatten_binary, flatten_binary, split_pieces
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.frames import add_struct_fields, text_or_empty

ID_TYPE = np.dtype("<u4")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, without truncation.

    Null and empty texts produce no ids, and duplicate rows get identical ids. Invalid UTF-8 is replaced with U+FFFD.
    Overlapping occurrences of a pair are merged leftmost first. An existing `token_ids` column is overwritten and all
    other columns are preserved. Empty input produces empty output.
    """
    token_ids = _make_chunked_udf(partial(encode_texts, vocabulary), "binary")(
        valid_utf8()
    )
    return add_struct_fields(docs, struct(token_ids.alias("token_ids")))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and incomplete UTF-8 sequences become U+FFFD.
    """
    decoded = _make_chunked_udf(partial(decode_ids, vocabulary), "string")(
        coalesce("token_ids", lit(b""))
    )
    return add_struct_fields(df, struct(decoded.alias("decoded")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, to inspect a model's input ids and the text they decode to."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encode_texts(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [token_ids, decode_ids(vocabulary, token_ids)], ["token_ids", "decoded"]
        )

    return add_struct_fields(
        docs,
        _make_chunked_udf(encode_and_decode, "token_ids binary, decoded string")(
            valid_utf8()
        ),
    )


def count_tokens(token_ids: Column) -> Column:
    """Count the token ids in a packed binary value."""
    return (octet_length(token_ids) / ID_TYPE.itemsize).cast("bigint")


def valid_utf8() -> Column:
    """Return the `text` column as non-null, valid UTF-8 bytes, as required by `encode_texts`."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text to packed token ids. Pieces are deduplicated before they are added to the pair index."""
    pieces, piece_offsets = split_pieces(texts, vocabulary.special_ids)
    dict_encoded = pieces.dictionary_encode()
    id_lists = merge_pieces(dict_encoded.dictionary, vocabulary)

    special_indices = (
        pc.index_in(
            dict_encoded.dictionary, pa.array(vocabulary.special_ids, pieces.type)
        )
        .fill_null(-1)
        .to_numpy()
    )
    list_indices = np.where(
        special_indices < 0, np.arange(len(id_lists)), len(id_lists) + special_indices
    )
    special_lists = pa.array(
        [[token_id] for token_id in vocabulary.special_ids.values()], id_lists.type
    )
    ids = (
        pa.concat_arrays([id_lists, special_lists])
        .take(list_indices)
        .take(dict_encoded.indices)
    )
    offsets = ids.offsets.to_numpy()[piece_offsets] * ID_TYPE.itemsize
    return unflatten_binary(
        ids.values.to_numpy().astype(ID_TYPE).view(np.uint8), offsets
    ).cast(pa.binary())


def decode_ids(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    """Decode each packed list of token ids to text."""

    def decode_row(packed: pa.Scalar) -> str:
        ids = np.frombuffer(packed.as_buffer(), ID_TYPE)
        content, _ = flatten_binary(
            vocabulary.token_bytes.take(ids[ids < len(vocabulary.token_bytes)])
        )
        return str(content, "utf-8", "replace")

    return pa.array(map(decode_row, token_ids), pa.string())


def _make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(batch[chunk]) for batch in batches for chunk in slice_texts(batch))

    return arrow_udf(process_batches, return_type)
