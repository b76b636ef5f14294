"""Batch text encoding within a task, with a cache so each distinct word is tokenised only once."""

from collections.abc import Callable, Sequence
from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer, pre_tokenizers

from matinee.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

REMEMBERED_PIECES = 3_000_000
MAX_CACHED_PIECE_BYTES = 32
PIECES_PER_CALL = 256
LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD_PATTERN = f"^ ?[{LATIN_LETTERS}]+$"
_PROBE_TEXT = (
    "A cat, it's,  sat.\n\n The U.S. paid 1,234.50 (or)... Über café.Next\tone , 你好 x.\n"
    f"McCoy and\niPhone {LATIN_LETTERS}"
)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces the same ids as the tokenizer.

    Texts are split before a space that starts a word, after a single line feed, and between a
    letter and a full stop or comma. Tokenizers that split words before merging never merge across
    those boundaries. Words of Latin letters need no further splitting and go directly to the
    tokenizer's model. If this changes the ids of a probe text, the encoder falls back to
    tokenising whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self._spelling = _spelling(self._tokenizer)
        self._memory = _PieceCache()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_PROBE_TEXT, *(f"{token.content} and" for token in added_tokens)]
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self.by_words = (
            self._word_by_word(pa.array([probe]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``end_id`` after each text, and each text's offset."""
        if self.by_words:
            ids, offsets = self._word_by_word(texts)
        else:
            id_lists = self._ask_tokenizer(texts)
            ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_numpy()
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary.cast(pa.string())).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        is_cached, cached_ids = self._memory.recall(pieces)
        uncached = pieces.filter(~is_cached)
        is_plain = pc.match_substring_regex(uncached, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        uncached_ids = _interleave_by_mask(
            is_plain,
            self._ask_model(uncached.filter(is_plain)),
            self._ask_tokenizer(uncached.filter(~is_plain)),
        )
        self._memory.add(uncached, uncached_ids)
        return _interleave_by_mask(is_cached, cached_ids, uncached_ids)

    def _ask_model(self, words: pa.Array) -> pa.ListArray:
        def encode(batch: Sequence[str]) -> Encoding:
            return self._model.encode("\n".join(batch).translate(self._spelling))

        return _encode_in_batches(words, encode)

    def _ask_tokenizer(self, pieces: pa.Array) -> pa.ListArray:
        def encode(batch: Sequence[str]) -> Encoding:
            return self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )

        return _encode_in_batches(pieces, encode)


class _PieceCache:
    """Token id cache for short pieces, limited to roughly ``REMEMBERED_PIECES`` entries.

    Pieces are looked up by hash and then checked for equality. The empty piece is stored under the
    maximum hash as a sentinel, so the binary search always returns a valid index.
    """

    def __init__(self):
        self._pieces = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._rows = np.zeros(1, np.int32)

    def recall(self, pieces: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of cache hits and the token ids of those pieces."""
        hashes, order = _sorted_hashes(pieces)
        rows = np.empty(len(pieces), np.int32)
        rows[order] = self._rows[np.searchsorted(self._hashes, hashes)]
        is_cached = pc.equal(self._pieces.take(rows), pieces).to_numpy(
            zero_copy_only=False
        )
        return is_cached, self._ids.take(rows[is_cached])

    def add(self, pieces: pa.Array, ids: pa.ListArray) -> None:
        if len(self._pieces) >= REMEMBERED_PIECES:
            return
        is_short = pc.less_equal(pc.binary_length(pieces), MAX_CACHED_PIECE_BYTES)
        hashes, order = _sorted_hashes(pieces.filter(is_short))
        positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._rows = np.insert(self._rows, positions, len(self._pieces) + order)
        self._pieces = pa.concat_arrays([self._pieces, pieces.filter(is_short)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(is_short)])


def _sorted_hashes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.fromiter(
        map(hash, pieces.to_numpy(zero_copy_only=False)), np.int64, len(pieces)
    )
    order = np.argsort(hashes)
    return hashes[order], order


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter and the leading space to its normalised, pre-tokenised form."""

    def preprocess(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return text
        return "".join(
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    letters = {letter: preprocess(letter) for letter in LATIN_LETTERS}
    return str.maketrans(
        letters | {" ": preprocess(" a").removesuffix(letters["a"]), "\n": "\n"}
    )


def _encode_in_batches(
    pieces: pa.Array, encode: Callable[[Sequence[str]], Encoding]
) -> pa.ListArray:
    """Return each piece's token ids. ``encode`` must use a piece's batch index as its word id."""
    ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    for batch in batched(pieces.to_numpy(zero_copy_only=False), PIECES_PER_CALL):
        encoding = encode(batch)
        ids.append(np.fromiter(encoding.ids, np.int32))
        lengths.append(
            np.bincount(np.fromiter(encoding.word_ids, int), minlength=len(batch))
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


def _interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask`` back into their original row order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    current_byte, next_byte = data[:-1], data[1:]
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    next_is_visible = (
        (next_byte > 0x20) & (next_byte != 0xC2) & (next_byte - np.uint8(0xE1) > 2)
    )
    is_boundary[: len(current_byte)] = (current_byte == ord(" ")) & next_is_visible
    # Accented letters start with C3, as do the multiplication (C3 97) and division (C3 B7) signs.
    word_ends = np.flatnonzero((next_byte == ord(".")) | (next_byte == ord(",")))
    is_accented = (data[word_ends - 1] == 0xC3) & ((data[word_ends] | 0x20) != 0xB7)
    is_boundary[word_ends + 1] = is_accented | (
        (data[word_ends] | 0x20) - np.uint8(ord("a")) < 26
    )
    newlines = np.flatnonzero((current_byte == ord("\n")) & next_is_visible)
    is_boundary[newlines + 1] = (data[newlines - 1] > 0x20) & (
        data[newlines - 1] < 0x7F
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
