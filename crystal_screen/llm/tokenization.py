"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crystal_screen.kernels.ragged import lengths_to_offsets, to_lists
from crystal_screen.llm.corpus import sum_by_text
from crystal_screen.llm.words import (
    ASCII_ALPHANUMERIC,
    make_byte_set,
    is_in,
    portions,
    strings_from_offsets,
    to_utf8_buffer,
)

CACHE_BYTES = 2**26
_MAX_BYTES_PER_CALL = 2**17
_PIECES_PER_RUN = 64

_ALPHANUMERIC = make_byte_set(ASCII_ALPHANUMERIC)
_NON_ALPHANUMERIC_ASCII = make_byte_set(set(range(128)) - set(ASCII_ALPHANUMERIC))
# In UTF-8, every Unicode whitespace character starts with one of the bytes excluded here.
_KNOWN_NON_WHITESPACE = make_byte_set(set(range(33, 256)) - {0xC2, 0xE1, 0xE2, 0xE3})


class Encoder:
    """Produces the same ids as the tokenizer, treating special tokens as plain text and adding none.

    Byte-level BPE never merges across word boundaries. For such vocabularies, texts are split at those
    boundaries and only uncached pieces are sent to the tokenizer, which is several times faster.
    Other vocabularies fall back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._memo_bytes = cache_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._works_by_piece = _splits_at_word_boundaries(json.loads(tokenizer_json))
        # A byte-level vocabulary represents each byte as one character, so token length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._works_by_piece:
            return self._tokenize(texts)
        data, offsets = to_utf8_buffer(texts)
        is_split = _find_safe_split_offsets(data, offsets)
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pieces = strings_from_offsets(data, split_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        n_pieces = np.diff(np.searchsorted(split_offsets, offsets))
        return ids.flatten().to_numpy(), sum_by_text(
            ids.value_lengths().to_numpy(), n_pieces
        )

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # This setting is lost when the tokenizer is serialized to an executor.
        self._tokenizer.encode_special_tokens = True
        ids, lengths = [np.empty(0, np.uint32)], []
        for batch in portions(
            [pa.record_batch({"text": texts.fill_null("")})], _MAX_BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _ids_of(self, distinct_pieces: pa.StringArray) -> pa.ListArray:
        if self._pieces.nbytes + self._piece_ids.nbytes > self._memo_bytes:
            self._forget()
        positions = pc.index_in(self._pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        piece_ids = pa.concat_arrays(
            [self._piece_ids, self._tokenize_pieces(distinct_pieces.take(misses))]
        )
        self._pieces, self._piece_ids = (
            pa.concat_arrays([self._pieces, distinct_pieces.take(misses)]),
            piece_ids,
        )
        return piece_ids.take(cache_indices)

    def _tokenize_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Tokenize pieces, concatenating them where safe to reduce the tokenizer's per-text overhead."""
        data, offsets = to_utf8_buffer(pieces)
        is_run_boundary = ~_find_safe_split_offsets(data, offsets)[offsets]
        is_run_boundary[::_PIECES_PER_RUN] = True
        ids, _ = self._tokenize(strings_from_offsets(data, offsets[is_run_boundary]))
        return to_lists(
            pa.array(ids),
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )


def _splits_at_word_boundaries(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    return (
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_safe_split_offsets(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where byte-level BPE always splits, regardless of wider context.

    These fall between an ASCII alphanumeric and a following non-alphanumeric ASCII character, and before
    a space that is followed by a non-whitespace character in the same text.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & is_in(
        data, _KNOWN_NON_WHITESPACE
    )[1:]
    is_split[offsets - 1] = False
    is_split[1:-1] |= (
        is_in(data, _ALPHANUMERIC)[:-1] & is_in(data, _NON_ALPHANUMERIC_ASCII)[1:]
    )
    return is_split
