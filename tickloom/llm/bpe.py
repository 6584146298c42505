"""Encode documents to byte-level BPE token ids and decode them, without a shuffle.

Texts are split before each word's leading space, a boundary that no token can span. Arrow
dictionary-encodes the words in each slice, so `byte_pairs` encodes each distinct word only once.
Arrow then reassembles the ids for each text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_column, to_utf8_bytes
from tickloom.llm.byte_pairs import BytePairCodec

_TOKEN_ID_DTYPE = np.dtype("<i4")
# A slice's offsets, words and ids use about 30 times as much memory as its texts.
_SLICE_BYTES = 512 * 1024
# Mask of bytes that start a non-whitespace character. Excludes control characters, space, and the
# UTF-8 lead bytes of other Unicode whitespace.
_STARTS_WORD = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    keys: Sequence[str] = ("doc_id",),
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning its `keys`, `n_tokens`, `ids` and, if `decode`, `decoded` text.

    Ids are returned as an array or, if `packed`, in the little-endian 32-bit binary format used by
    training shards. Null and empty texts produce no tokens, and no text is truncated. Rows are
    encoded independently, so keys may be null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """

    def encode_slice(texts: pa.Array) -> Iterator[Sequence]:
        packed_ids = encode_texts(texts, codec)
        ids = unpack_ids(packed_ids)
        yield pc.list_value_length(ids)
        yield packed_ids if packed else ids
        if decode:
            yield decode_ids(ids, codec)

    fields = [
        "n_tokens long",
        "ids binary" if packed else "ids array<int>",
        "decoded string",
    ]
    rows = docs.select(F.struct(*keys).alias("keys"), "text")
    result_ddl = ", ".join(fields if decode else fields[:-1])
    encoded = map_column(rows, "text", encode_slice, result_ddl, _SLICE_BYTES)
    return encoded.select("keys.*", *encoded.columns[1:])


def decode_documents(
    encoded: DataFrame, codec: BytePairCodec, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array `ids`, returning `keys` and `text`. Null ids decode to empty text."""

    def decode_slice(ids: pa.Array) -> Iterator[Sequence]:
        yield decode_ids(ids if pa.types.is_list(ids.type) else unpack_ids(ids), codec)

    rows = encoded.select(F.struct(*keys).alias("keys"), "ids")
    return map_column(rows, "ids", decode_slice, "text string").select("keys.*", "text")


def encode_texts(texts: pa.Array, codec: BytePairCodec) -> pa.Array:
    """Encode each text as packed token ids."""
    data, text_offsets = _concat_with_offsets(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary[spaces] = _STARTS_WORD[byte_values[spaces + 1]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    encoded = pa.array(
        list(map(codec.encode, words.dictionary.to_numpy(False))), pa.binary()
    )
    ids_by_text = pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), encoded.take(words.indices)
    )
    return pc.binary_join(ids_by_text, b"")


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Convert packed token ids to lists of integers."""
    data, offsets = _concat_with_offsets(packed)
    return pa.ListArray.from_arrays(
        offsets // _TOKEN_ID_DTYPE.itemsize, np.frombuffer(data, _TOKEN_ID_DTYPE)
    )


def decode_ids(ids: pa.ListArray, codec: BytePairCodec) -> list[str]:
    """Decode each list of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(codec.spellings) - 1
    token_bytes = codec.spellings.take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
    return [text.decode(errors="replace") for text in joined.to_pylist()]


def _concat_with_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    parts = to_utf8_bytes(values)
    return b"".join(parts), np.cumsum([0, *map(len, parts)])
