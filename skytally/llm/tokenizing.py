"""Encode blocks of text with the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from skytally.llm.batches import (
    to_binary_array,
    to_offsets_and_bytes,
    concatenate_entries,
    lengths_to_offsets,
)

_TEXTS_PER_BATCH = 512
_PIECES_PER_BATCH = 128

_OTHER, _SPACE, _LINE_BREAK, _MARK, _ALPHANUMERIC = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
(
    _BYTE_CLASSES[ord(" ")],
    _BYTE_CLASSES[ord("\n")],
    _BYTE_CLASSES[ord("!") : ord("~") + 1],
) = (_SPACE, _LINE_BREAK, _MARK)
_BYTE_CLASSES[[code for code in range(128) if chr(code).isalnum()]] = _ALPHANUMERIC


class BlockEncoder:
    """Produces the same ids as the library, without adding or parsing special tokens.

    A plain byte-level tokenizer never merges across certain boundaries. For these tokenizers, texts
    are split there and each distinct piece is encoded once per block, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Encode non-null texts, returning one array of token ids per consecutive batch."""
        batches = _slice_array(texts, _TEXTS_PER_BATCH)
        if not self._is_plain_byte_level():
            return [
                pa.array(self._ids(batch.to_pylist()), pa.list_(pa.int32()))
                for batch in batches
            ]
        pieces, batch_offsets = zip(*map(_split_texts, batches))
        pieces = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        ids = self._encode_pieces(pieces.dictionary)
        starts = lengths_to_offsets([offsets[-1] for offsets in batch_offsets])
        return [
            concatenate_entries(ids, pieces.indices.slice(start, offsets[-1]), offsets)
            for start, offsets in zip(starts, batch_offsets)
        ]

    def _is_plain_byte_level(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(tokenizer.model, models.BPE)
            and not tokenizer.model.continuing_subword_prefix
            and not tokenizer.model.end_of_word_suffix
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        )

    def _ids(self, inputs: list, is_pretokenized: bool = False) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A token character is one byte, so token lengths locate piece ends."""
        batches = _slice_array(pieces.cast(pa.large_string()), _PIECES_PER_BATCH)
        encoded = (
            self._ids([batch.to_pylist()], is_pretokenized=True)[0] for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        widths = np.bincount(ids)
        used_ids = np.flatnonzero(widths)
        widths[used_ids] = [
            len(self._tokenizer.id_to_token(token_id)) for token_id in used_ids
        ]
        ends = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(widths[ids]), ends), ids
        )


def _slice_array(values: pa.Array, length: int) -> list[pa.Array]:
    return [values.slice(start, length) for start in range(0, len(values), length)]


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that do not affect byte-level pre-tokenization.

    Returns the pieces and each text's offset into them.
    """
    offsets, data = to_offsets_and_bytes(texts)
    classes = _BYTE_CLASSES[data]
    before, after = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    # Split after an ASCII letter or digit, unless the word may continue.
    is_boundary[1:-1] = (
        (before == _ALPHANUMERIC) & (after != _ALPHANUMERIC) & (after != _OTHER)
    )
    # Split before a space that is adjacent to a visible ASCII character.
    is_boundary[1:-1] |= (before >= _MARK) & (after == _SPACE)
    is_boundary[:-2] |= (before == _SPACE) & (after >= _MARK)
    # Split after a single newline between visible ASCII characters.
    is_boundary[2:-1] |= (
        (classes[:-2] >= _MARK)
        & (classes[1:-1] == _LINE_BREAK)
        & (classes[2:] >= _MARK)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(boundaries, data).cast(pa.binary()), np.searchsorted(
        boundaries, offsets
    )
