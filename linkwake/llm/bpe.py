"""Byte-level byte-pair encoding (BPE) and decoding. Merges are selected with a segment tree; see `merges`."""

import base64
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from linkwake.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    iter_strings,
    with_computed_columns,
)
from linkwake.llm.merges import NO_RANK, PieceEncoder, build_pair_ranks

# Standard byte-level BPE pre-tokenizer pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte lookup table: false up to 0x20 (covers ASCII whitespace) and for UTF-8 lead bytes of non-ASCII whitespace.
_IS_NON_SPACE_LEAD_BYTE = bytes(
    value > 0x20 and value not in b"\xc2\xe1\xe2\xe3" for value in range(256)
)
_CHUNK_BYTES = 4 << 20
_LETTER_OR_NUMBER = regex.compile(r"[\p{L}\p{N}]")
_NONCHARACTER = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which double as token ids, and a pre-tokenizer pattern whose matches are encoded separately."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        ids = set(self.ranks.values())
        if len(ids) != len(self.ranks) or min(ids) < 0 or max(ids) >= NO_RANK:
            raise ValueError(f"ranks must be distinct and lie from 0 to {NO_RANK - 1}")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Tokenize `text` into `token_ids` without truncation. Special token strings are treated as ordinary text.

    The ids are an ARRAY<INT>, or with `packed` a BINARY of little-endian int32 values for training loaders to map.
    Rows are encoded independently, including duplicates. Null or empty text produces no tokens. When pair ranks tie,
    the leftmost pair merges first. Other columns pass through, but an existing `token_ids` is replaced.
    """
    encode_all = _make_encoder(docs.sparkSession, vocabulary)

    def encode_chunks(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        return ([ids if packed else _unpack_ids(ids)] for ids in encode_all(chunks))

    return with_computed_columns(
        docs,
        "text",
        f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}",
        encode_chunks,
        _CHUNK_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, in either the array or packed format from `encode`, into a `decoded` column.

    The output is BINARY because a token sequence may end mid-character. A null list decodes to empty bytes, and a list
    with a null or unknown id decodes to null. Other columns pass through, but an existing `decoded` is replaced.
    """
    decode_ids = _make_decoder(df.sparkSession, vocabulary)
    return with_computed_columns(
        df,
        "token_ids",
        "decoded BINARY",
        lambda chunks: ([decode_ids(ids)] for ids in chunks),
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode to packed ids and decode them in a single UDF, using one Python worker per task instead of two."""
    encode_all = _make_encoder(docs.sparkSession, vocabulary)
    decode_ids = _make_decoder(docs.sparkSession, vocabulary)

    def round_trip(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        return ([ids, decode_ids(ids)] for ids in encode_all(chunks))

    return with_computed_columns(
        docs, "text", "token_ids BINARY, decoded BINARY", round_trip, _CHUNK_BYTES
    )


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    broadcast_ranks = spark.sparkContext.broadcast(
        (dict(vocabulary.ranks), build_pair_ranks(vocabulary.ranks))
    )
    pattern = vocabulary.pattern

    def encode_all(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(*broadcast_ranks.value)
        return (_encode_texts(chunk, pattern, encoder) for chunk in chunks)

    return encode_all


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    broadcast_tokens = spark.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())
    )

    def decode_ids(chunk: pa.Array) -> pa.Array:
        id_lists = (
            chunk.fill_null([]) if pa.types.is_list(chunk.type) else _unpack_ids(chunk)
        )
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        tokens = broadcast_tokens.value.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], tokens), b""
        )

    return decode_ids


def _encode_texts(texts: pa.Array, pattern: str, encoder: PieceEncoder) -> pa.Array:
    """Encode texts to packed ids. Words repeat often, so each distinct word is split once and each piece merged once."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        # This pattern starts a new match at every space followed by non-whitespace, regardless of context.
        values = np.frombuffer(data, np.uint8)
        is_boundary[:-2] = (values[:-1] == ord(" ")) & np.frombuffer(
            data.translate(_IS_NON_SPACE_LEAD_BYTE), bool
        )[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)

    segments = to_binary_array(data, starts).dictionary_encode()
    matches = pa.array(
        _find_matches(segments.dictionary, pattern), pa.large_list(pa.large_string())
    )
    pieces = matches.flatten().dictionary_encode()
    encoded_segments = _concat_segments(
        encoder.encode(pieces.dictionary).take(pieces.indices),
        matches.offsets.to_numpy(),
    )
    return _concat_segments(
        encoded_segments.take(segments.indices), np.searchsorted(starts, offsets)
    )


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield each text's matches, classifying letters and numbers by Arrow's Unicode tables, which match tiktoken's.

    `regex` uses a newer Unicode version, so characters added since then are masked as unassigned before matching.
    """
    compiled = regex.compile(pattern)
    code_points = np.flatnonzero(np.bincount(_code_points(texts)))
    alnum_chars = pa.array(
        filter(_LETTER_OR_NUMBER.match, map(chr, code_points)), pa.string()
    )
    newer_chars = frozenset(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )
    mask_table = dict.fromkeys(map(ord, newer_chars), _NONCHARACTER)
    for text in iter_strings(texts):
        if newer_chars and not newer_chars.isdisjoint(text):
            yield [
                text[match.start() : match.end()]
                for match in compiled.finditer(text.translate(mask_table))
            ]
        else:
            yield compiled.findall(text, concurrent=False)


def _code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        to_byte_buffer(texts)[0].decode(errors="replace").encode("utf-32-le"), np.uint32
    )


def _concat_segments(segments: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = to_byte_buffer(segments)
    return to_binary_array(data, byte_offsets[group_offsets])


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = to_byte_buffer(packed)
    if (offsets % 4).any():
        raise ValueError("packed token ids take four bytes each")
    return pa.ListArray.from_arrays(
        (offsets // 4).astype(np.int32), np.frombuffer(data, "<i4")
    )
