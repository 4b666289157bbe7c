"""Reproducible SentencePiece encoding with subword sampling, and lossless decoding.

Both run in a single pass without a shuffle. Random draws depend only on the seed, the row's key and the
position in the text, so results are unaffected by partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tideweir.llm.frames import (
    BatchFunction,
    column,
    unique_column_name,
    with_batch_column,
)
from tideweir.llm.lattice import (
    NO_PIECE,
    LatticeSampler,
    PieceTrie,
    get_bytes_and_offsets,
)
from tideweir.llm.vocabularies import read_vocabulary

# The symbol that represents a space in the vocabulary.
SPACE_MARKER = "▁"

# Approximate number of input bytes per lattice, regardless of text length.
LATTICE_BYTES = 1 << 19


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: the bytes and log-probability of each id, and the ``prefix`` prepended to each text."""

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    trie: PieceTrie
    prefix: str

    @classmethod
    def load(cls, file: str | Path) -> PieceModel:
        """Load a SentencePiece model with byte fallback. Its normalisation rules are skipped because they are lossy.

        Unigram model scores are log-probabilities. BPE model scores are integers that only rank the merges,
        so BPE probabilities are derived from the piece order using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary(file)
        )
        ids = range(processor.get_piece_size())
        byte_pieces = [
            processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)
        ]
        if not all(map(processor.is_byte, byte_pieces)):
            raise ValueError(
                f"{file} has no byte fallback, so it can't encode every text without loss"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            n for n in ids if not any(is_special(n) for is_special in special_checks)
        ]
        pieces = {
            processor.id_to_piece(n).replace(SPACE_MARKER, " ").encode(): n
            for n in normal_ids
        }
        surfaces = {n: piece for piece, n in pieces.items()} | {
            n: bytes([v]) for v, n in enumerate(byte_pieces)
        }

        scores = np.array([processor.get_score(n) for n in ids])
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(frequencies / frequencies.sum())
        scores[byte_pieces] = scores[normal_ids].min()
        prefix = (
            " "
            if processor.encode("a", out_type=str)[0].startswith(SPACE_MARKER)
            else ""
        )
        return cls(
            [surfaces.get(n, b"") for n in ids],
            scores,
            PieceTrie.of(pieces, byte_pieces),
            prefix,
        )


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    key_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "piece_ids",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add the piece ids of one segmentation per text, sampled in proportion to its probability raised to ``alpha``.

    An ``alpha`` of 0 samples uniformly; a large value gives the most likely segmentation. Use a different ``seed``
    for each epoch. Rows with the same key and text get the same ids, and null is treated as a regular key.
    A null text gives null and an empty text gives an empty array.
    Texts are never truncated, empty input gives empty output, and only ``output_col`` is overwritten.
    """
    return with_batch_column(
        docs,
        output_col,
        "array<int>",
        _make_encoder_factory(model, alpha),
        *_build_encoder_inputs(key_col, text_col, seed),
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "piece_ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode piece ids into a text column. Ids from :func:`sample_pieces` decode to exactly the original text.

    A null array gives null. Null, control and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    decode = _make_decoder(model)
    return with_batch_column(df, output_col, "string", lambda: decode, column(ids_col))


def encode_with_roundtrip_check(
    docs: DataFrame,
    model: PieceModel,
    key_col: str = "doc_id",
    text_col: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each row's key, ``piece_ids`` as in :func:`sample_pieces`, ``n_pieces`` and a ``lossless`` flag.

    Encoding and decoding run in the same worker, since a second worker per task would double memory use.
    """
    encoder_factory = _make_encoder_factory(model, alpha)
    decode = _make_decoder(model)

    def make_batch_function() -> BatchFunction:
        encode = encoder_factory()

        def encode_and_verify(texts: pa.Array, row_seeds: pa.Array) -> pa.Array:
            ids = encode(texts, row_seeds)
            is_lossless = [
                decoded == text for decoded, text in zip(decode(ids), texts.to_pylist())
            ]
            return pa.StructArray.from_arrays(
                [ids, pa.array(is_lossless, pa.bool_())], ["ids", "lossless"]
            )

        return encode_and_verify

    result_col = unique_column_name(docs, "trip")
    result_type = "struct<ids: array<int>, lossless: boolean>"
    return with_batch_column(
        docs,
        result_col,
        result_type,
        make_batch_function,
        *_build_encoder_inputs(key_col, text_col, seed),
    ).select(
        column(key_col),
        expr(f"{result_col}.ids AS piece_ids"),
        expr(f"bigint(coalesce(array_size({result_col}.ids), 0)) AS n_pieces"),
        f"{result_col}.lossless",
    )


def _build_encoder_inputs(
    key_col: str, text_col: str, seed: int
) -> tuple[Column, Column]:
    return column(text_col).cast("string"), xxhash64(
        column(key_col).cast("string"), lit(seed).cast("bigint")
    )


def _make_encoder_factory(
    model: PieceModel, alpha: float
) -> Callable[[], BatchFunction]:
    if not 0 <= alpha < np.inf:
        raise ValueError("alpha must be finite and not negative")
    trie = model.trie
    log_weights = alpha * model.log_probabilities
    prefix = model.prefix
    return lambda: partial(_encode_batch, LatticeSampler(trie, log_weights), prefix)


def _make_decoder(model: PieceModel) -> BatchFunction:
    return partial(
        _decode_batch, pa.array([*model.surfaces, b""], pa.large_binary()), model.prefix
    )


def _decode_batch(surfaces: pa.Array, prefix: str, lists: pa.Array) -> list[str | None]:
    ids = lists.flatten().fill_null(-1).to_numpy()
    empty_id = len(surfaces) - 1
    data, piece_offsets = get_bytes_and_offsets(
        surfaces.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
    )
    row_ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
    row_bytes = (
        data[start:end].tobytes()
        for start, end in pairwise(piece_offsets[np.append(0, row_ends)])
    )
    texts = (raw.decode(errors="replace").removeprefix(prefix) for raw in row_bytes)
    return [
        text if is_valid else None
        for text, is_valid in zip(texts, lists.is_valid().to_pylist())
    ]


def _encode_batch(
    sampler: LatticeSampler, prefix: str, texts: pa.Array, row_seeds: pa.Array
) -> pa.Array:
    prefixed = [prefix + text if text else "" for text in texts.to_pylist()]
    data, text_offsets = get_bytes_and_offsets(pa.array(prefixed, pa.large_string()))
    chunk_offsets = sampler.stretch_bounds(data, text_offsets)
    # A chunk's RNG counter is its row's seed plus its end offset within the text.
    counters = np.repeat(
        row_seeds.to_numpy() - text_offsets[:-1],
        np.diff(np.searchsorted(chunk_offsets, text_offsets)),
    )
    counters += chunk_offsets[1:]

    sampled_ids = np.empty(len(data), np.int32)
    split_points = np.searchsorted(
        chunk_offsets, [*range(0, len(data), LATTICE_BYTES), len(data)]
    )
    for low, high in pairwise(np.unique(split_points)):
        span = slice(chunk_offsets[low], chunk_offsets[high])
        sampled_ids[span] = sampler.sample(
            data[span], chunk_offsets[low : high + 1] - span.start, counters[low:high]
        )
    piece_ends = np.flatnonzero(sampled_ids != NO_PIECE)
    list_offsets = np.searchsorted(piece_ends, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, sampled_ids[piece_ends], mask=texts.is_null()
    )
