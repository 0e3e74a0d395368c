"""Batch tokenization, with per-word caching when it produces identical token IDs."""

import os
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabtrail.llm.words import (
    to_binary_array,
    flatten_bytes,
    split_words,
    string_hashes,
)

_MEMO_BYTES = 32 << 20
# Overhead per cache entry, excluding the string and its IDs: two offsets, a hash and an index.
_ENTRY_BYTES = 20
_STEMS_PER_TEXT = 100
_PROBE_TEXT = " It's  a\tTest, OK?!\r\n\n1 2 . naïve; e \N{COMBINING ACUTE ACCENT} 's ΟΔΟΣ 日本 語\x0b( a)"


class _BoundedCache:
    """Cache the encodings of the first strings seen, which tend to include the most frequent.

    Size is capped at ``_MEMO_BYTES`` regardless of string length. Strings are looked up by hash
    and then compared in full, so a hash collision cannot cause a false hit.
    """

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode, self._room = encode, _MEMO_BYTES
        # Seed the cache with one entry so every lookup has a string to compare against.
        self._strings = pa.array([""])
        self._ids = encode([""])
        self._hashes = string_hashes(self._strings)
        self._places = np.zeros(1, np.int32)

    def _remember(self, strings: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        sizes = (
            pc.add(pc.binary_length(strings), pc.binary_length(ids)).to_numpy()
            + _ENTRY_BYTES
        )
        count = np.searchsorted(np.cumsum(sizes), self._room, side="right")
        if count:
            order = np.argsort(hashes[:count])
            insert_positions = np.searchsorted(self._hashes, hashes[order])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
            self._places = np.insert(
                self._places, insert_positions, len(self._strings) + order
            )
            self._strings = pa.concat_arrays([self._strings, strings[:count]])
            self._ids = pa.concat_arrays([self._ids, ids[:count]])
            self._room -= sizes[:count].sum()

    def __call__(self, strings: pa.Array) -> pa.Array:
        dict_encoded = strings.dictionary_encode()
        distinct = dict_encoded.dictionary
        hashes = string_hashes(dict_encoded.dictionary)
        cache_indices = self._places.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        is_miss = pc.not_equal(self._strings.take(cache_indices), distinct)
        misses = distinct.filter(is_miss)
        new_ids = self._encode(misses.to_numpy(zero_copy_only=False).tolist())
        ids = pc.replace_with_mask(self._ids.take(cache_indices), is_miss, new_ids)
        self._remember(misses, hashes[is_miss.to_numpy(zero_copy_only=False)], new_ids)
        return ids.take(dict_encoded.indices)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into an alphabetic stem and a remainder of trailing punctuation.

    A word that does not fit this pattern has an empty stem and is returned whole as the remainder.
    """
    trimmed = pc.ascii_rtrim(words, string.punctuation)
    stems = pc.if_else(pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), "")
    data, offsets = flatten_bytes(words)
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(stems).to_numpy()
    remainders = to_binary_array(data, split_offsets).take(
        np.arange(1, len(split_offsets), 2)
    )
    return stems.cast(pa.string()), remainders.cast(pa.string())


class TextEncoder:
    """Encode texts to the same IDs as a ``tokenizers`` definition with ``add_special_tokens=False``.

    Some tokenizers use an end-of-word suffix, ignore case and whitespace, and split letters from
    punctuation. For these, a text's IDs are the concatenation of its words' IDs, which are kept in
    a bounded cache because most words repeat. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = self._tokenizer.get_vocab_size()
        self.id_type = np.min_scalar_type(self.id_count - 1)

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.id_count, bool)
        for token, token_id in self._tokenizer.get_vocab().items() if suffix else ():
            self._ends_word[token_id] = token.endswith(suffix)
        self._stem_ids, self._rest_ids = _BoundedCache(
            self._encode_stems
        ), _BoundedCache(self._encode_each)
        per_word_ids = b"".join(
            self._encode_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        )
        self._word_by_word = (
            bool(suffix)
            and [per_word_ids] == self._encode_each([_PROBE_TEXT]).to_pylist()
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        def encode_text(text: str) -> bytes:
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return array(self.id_type.char, encoding.ids).tobytes()

        return pa.array(map(encode_text, texts), pa.binary())

    def _encode_stems(self, stems: list[str]) -> pa.Array:
        """Encode stems as joined texts and split the IDs at word ends, halving tokenization time."""
        starts = range(0, len(stems), _STEMS_PER_TEXT)
        texts = [" ".join(stems[start : start + _STEMS_PER_TEXT]) for start in starts]
        ids = flatten_bytes(self._encode_each(texts))[0].view(self.id_type)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(stems):
            return self._encode_each(stems)
        return to_binary_array(ids, np.append(0, word_ends))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        stems, remainders = _split_trailing_punctuation(words)
        return pc.binary_join_element_wise(
            self._stem_ids(stems), self._rest_ids(remainders), b""
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of non-null texts and each text's offset into them."""
        if self._word_by_word:
            words = split_words(texts)
            data, word_offsets = flatten_bytes(
                self._encode_words(words.vocabulary).take(words.ids)
            )
            offsets = word_offsets[words.offsets]
        else:
            data, offsets = flatten_bytes(self._encode_each(texts.to_pylist()))
        return data.view(self.id_type), offsets // self.id_type.itemsize
