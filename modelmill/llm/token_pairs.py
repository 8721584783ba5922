"""Encode the same bytes with two tokenizers: a byte-level BPE (A) and a SentencePiece BPE (B)."""

import os
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from modelmill.llm.ragged import (
    to_binary_array,
    to_byte_strings,
    flatten_to_bytes,
    lengths_to_offsets,
    sums,
)
from modelmill.llm.segments import SegmentEncoder

SPACE_MARKER = "▁"
SEGMENTS_PER_BATCH = 2_000
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Replaces the token ids of a segment that does not round-trip through both tokenizers.
MISMATCH_SENTINEL = 2**31 - 1


class TokenBatch(NamedTuple):
    """The concatenated token ids of several texts, with the start offset of each text."""

    ids: np.ndarray
    offsets: np.ndarray


class TokenizerPair:
    """Encodes each text, prefixed with a space, with both tokenizers. Repeated words encode once.

    Neither vocabulary may contain a token that spans a word and the following space. This is
    validated on construction.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(byte_level_json)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        vocabs = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(self._b)
        if any(
            b" " in token.lstrip(b" \t\r\n\xc2\xa0")
            for vocab in vocabs
            for token in vocab
        ):
            raise ValueError("tokens that span several words are not supported")
        self.spellings = [pa.array(vocab, pa.large_binary()) for vocab in vocabs]
        self._encoder = SegmentEncoder(self._encode_segments, spaces_only=True)

    @cached_property
    def lengths(self) -> list[np.ndarray]:
        """Byte length of each token, indexed by id, for A and for B."""
        return [np.diff(flatten_to_bytes(vocab)[1]) for vocab in self.spellings]

    @cached_property
    def numerals(self) -> pa.Array:
        """Lookup table where entry `3 * id + k` is the decimal id followed by `",|;"[k]`."""
        ids = range(max(map(len, self.spellings)))
        return pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in ",|;"],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Return A's and B's tokens. Texts that are null, empty or fail to round-trip have none."""
        data, offsets = flatten_to_bytes(texts)
        non_empty = np.diff(offsets) > 0
        prefixed = np.insert(data, offsets[:-1][non_empty], ord(" "))
        id_lists = self._encoder(
            to_binary_array(prefixed, offsets + lengths_to_offsets(non_empty))
        )
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_valid = np.repeat(~sums(ids == MISMATCH_SENTINEL, offsets), np.diff(offsets))
        a_idx, b_idx = (np.flatnonzero(is_valid & mask) for mask in (ids >= 0, ids < 0))
        a_ids, b_ids = ids[a_idx], ~ids[b_idx]
        return TokenBatch(a_ids, a_idx.searchsorted(offsets)), TokenBatch(
            b_ids, b_idx.searchsorted(offsets)
        )

    def _encode_segments(self, segments: pa.Array) -> pa.LargeListArray:
        """Encode each segment as A's ids followed by the bitwise complements of B's ids."""
        chunks = [pa.array([], pa.large_list(pa.int32()))]
        for start in range(0, len(segments), SEGMENTS_PER_BATCH):
            batch = segments[start : start + SEGMENTS_PER_BATCH]
            words = [word.decode(errors="replace") for word in to_byte_strings(batch)]
            a_lists = [
                encoding.ids
                for encoding in self._a.encode_batch_fast(
                    words, add_special_tokens=False
                )
            ]
            # SentencePiece adds the leading space back itself, unless its input is empty.
            b_lists = self._b.encode([word[1:] for word in words], num_threads=1)
            b_lists = [ids or [self._b.piece_to_id(SPACE_MARKER)] for ids in b_lists]
            round_trips = self._spells(0, a_lists, batch) & self._spells(
                1, b_lists, batch
            )
            combined = [
                (
                    a_ids + [~token_id for token_id in b_ids]
                    if is_valid
                    else [MISMATCH_SENTINEL]
                )
                for a_ids, b_ids, is_valid in zip(
                    a_lists, b_lists, round_trips.tolist()
                )
            ]
            chunks.append(pa.array(combined, chunks[0].type))
        return pa.concat_arrays(chunks)

    def _spells(
        self, tokenizer_idx: int, ids: list[list[int]], segments: pa.Array
    ) -> np.ndarray:
        id_lists = pa.array(ids, pa.large_list(pa.int32()))
        data, offsets = flatten_to_bytes(
            self.spellings[tokenizer_idx].take(id_lists.values)
        )
        decoded = to_binary_array(data, offsets[id_lists.offsets.to_numpy()])
        return pc.equal(decoded, segments).to_numpy(zero_copy_only=False)


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    codepoint_to_byte = dict(enumerate(non_printable, 0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def id_to_bytes(token_id):
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(SPACE_MARKER, " ").encode()

    return [id_to_bytes(token_id) for token_id in range(model.get_piece_size())]
