"""Encode texts as token ids using a tokenizer definition from the `tokenizers` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from paystrata.llm import batches

_SHARED_BYTES = 36 << 20
_ENCODED_BYTES = 64 << 10
# Possible first bytes of UTF-8 whitespace: control characters and space, then the lead bytes of U+0085 to U+3000.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION = b".,;:!?\n"
_SPECIAL_TOKEN = re.compile(r"<[\w|/]+>")
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")
# A byte-level vocabulary maps each byte to its Latin-1 character, or to a code point from U+0100 up if that is invisible.
_BYTE_TO_CODE_POINT = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))


class TextEncoder:
    """Encoder that tokenizes each distinct word once and matches the tokenizer's output without added special tokens.

    A byte-level tokenizer always splits at a space followed by non-whitespace, and at punctuation after a letter.
    A text's token ids are therefore the concatenation of its words' ids, and a word of plain letters can be passed
    directly to the tokenizer's model. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_words = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                _SPECIAL_TOKEN.fullmatch(token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        )
        self._tokenize_word = self._tokenizer.model.tokenize
        self._may_follow_space = np.ones(256, bool)
        self._may_follow_space[[*_WHITESPACE_LEAD_BYTES, ord("<")]] = False

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. A null text yields an empty array."""
        for batch_slice in batches.slice_texts(texts, _SHARED_BYTES):
            yield from self._encode_together(texts[batch_slice])

    def _encode_together(self, texts: pa.Array) -> Iterator[np.ndarray]:
        word_chunks, text_starts = zip(
            *(
                self._split(texts[batch_slice])
                for batch_slice in batches.slice_texts(texts)
            )
        )
        word_chunks = pa.chunked_array(word_chunks).dictionary_encode().chunks
        word_token_ids, offsets = self._encode_each(word_chunks[0].dictionary)
        for chunk, starts in zip(word_chunks, text_starts, strict=True):
            word_indices = chunk.indices.to_numpy()
            lengths = offsets[word_indices + 1] - offsets[word_indices]
            token_ids = word_token_ids[batches.ranges(offsets[word_indices], lengths)]
            yield from np.split(
                token_ids, batches.sizes_to_offsets(lengths)[starts[1:]]
            )[:-1]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words plus a trailing empty sentinel, and the indices of each text's first word and the sentinel."""
        data, offsets = batches.texts_to_buffers(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_word_start[:-2] = (data[:-1] == ord(" ")) & self._may_follow_space[
                data[1:]
            ]
            after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
            for punct_byte in _PUNCTUATION:
                is_word_start[1:-1] |= after_letter & (data[1:] == punct_byte)
        is_word_start[offsets] = True
        word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
        return batches.buffers_to_array(data, word_offsets).cast(
            pa.binary()
        ), np.searchsorted(word_offsets, offsets)

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, lengths = [np.zeros(0, np.uint32)], []
        for batch_slice in batches.slice_texts(words, _ENCODED_BYTES):
            encoded = list(map(self._encode_word, words[batch_slice].to_pylist()))
            token_ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(token_ids), batches.sizes_to_offsets(
            np.array(lengths, np.int64)
        )

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self._by_words and _PLAIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._tokenize_word(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids
