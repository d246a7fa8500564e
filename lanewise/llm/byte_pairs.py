"""Wrapper for the tokenizers library that deduplicates words within a batch before encoding."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from lanewise.llm.batches import (
    to_binary_array,
    split_into_chunks,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

CHUNKS_PER_CALL = 500

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class BatchTokenizer:
    """Tokenizer for Arrow string arrays that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level BPE never merges across the space before a word, so only the distinct chunks between
    such spaces need encoding. Other tokenizer types fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _MULTIBYTE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens.values()]
        ] = False
        lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(lengths) + 1, np.int32)
        self._token_bytes[list(lengths)] = list(lengths.values())
        self.splits_at_words = _is_plain_byte_bpe(tokenizer)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self.splits_at_words:
            ids_per_text = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(ids_per_text), np.uint32
            ), lengths_to_offsets([len(ids) for ids in ids_per_text])
        chunks, first_chunk_indices = split_into_chunks(texts, self._before_words)
        encoded = chunks.dictionary_encode()
        packed, offsets = get_bytes_and_offsets(
            self._encode_each(encoded.dictionary).take(encoded.indices)
        )
        return packed.view(np.uint32), offsets[first_chunk_indices] // 4

    def _before_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = data == ord(" ")
        is_boundary[:-1] &= self._opens_word[data[1:]]
        is_boundary[offsets[offsets > 0] - 1] = False
        return is_boundary

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's packed token ids. Chunks are encoded in groups, then split using token byte lengths."""
        data, offsets = get_bytes_and_offsets(chunks)
        is_group_start = np.append(
            ~self._before_words(data, offsets)[offsets[:-1]], True
        )
        is_group_start[::CHUNKS_PER_CALL] = True
        groups = (
            to_binary_array(data, offsets[is_group_start]).cast(pa.string()).to_pylist()
        )
        ids_per_group = (
            self._tokenizer.encode_batch_fast([group], add_special_tokens=False)[0].ids
            for group in groups
        )
        ids = np.fromiter(chain.from_iterable(ids_per_group), np.uint32)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
    )
