"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shotlake.llm.arrays import (
    Ragged,
    from_lists,
    index_ranges,
    lengths_to_offsets,
    slice_batches,
)

MAX_REMEMBERED_WORDS = 2_000_000

# The library allocates a lot of memory per text. Small batches let it reuse that memory while it is still cached.
_CALL_BYTES, _WORDS_PER_LINE = 8 << 10, 32

# One or more Latin, Greek or Cyrillic letters, with an optional trailing period or comma.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿα-ωА-я]+[.,]?$"
_PROBE = "A probe,  with\ttabs\nand lines.\r\n It's 12 o'clock "


class Encoder:
    """Encodes texts without truncation or special tokens, and appends ``end_id`` to each.

    ``by_word`` requires a tokenizer that discards whitespace and never merges across it. Each distinct word is
    then encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._by_word = end_id, by_word
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocab.values()) < 1 << 16 else "<u4"
        )
        self._ends_piece = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_piece[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()
        probe = pa.array([_PROBE])
        if by_word and not np.array_equal(
            self._encode_words(probe).values, self._encode_whole(probe).values
        ):
            raise ValueError(
                "This tokenizer keeps white space, so it cannot encode word by word."
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null or empty text encodes to just ``end_id``."""
        texts = texts.fill_null("")
        ids = self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], self._end_id),
            lengths_to_offsets(ids.lengths() + 1),
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        chunks = [pa.array([], list_type)]
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], "text", limit=_CALL_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return from_lists(pa.concat_arrays(chunks))

    def _encode_words(self, texts: pa.Array) -> Ragged:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._ids.offsets[cache_indices][word_indices]
        lengths = self._ids.lengths()[cache_indices][word_indices]
        word_offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return Ragged(
            self._ids.values[index_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._words.nbytes > 32 * MAX_REMEMBERED_WORDS
        ):
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        for indices, encode in (misses[is_plain], self._encode_plain), (
            misses[~is_plain],
            self._encode_whole,
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            new_words = words.take(indices).cast(pa.string())
            ids = encode(new_words)
            self._words = pa.concat_arrays([self._words, new_words])
            offsets = np.append(
                self._ids.offsets, ids.offsets[1:] + len(self._ids.values)
            )
            self._ids = Ragged(np.append(self._ids.values, ids.values), offsets)
        return cache_indices

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """Encode plain words in space-joined batches, then split the ids at end-of-word tokens.

        A word's letters form one pre-token and trailing punctuation forms another. If the pre-token count does not
        match, fall back to encoding each word separately.
        """
        line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        ids = self._encode_whole(
            pc.binary_join(pa.ListArray.from_arrays(line_offsets, words), " ")
        ).values
        ends = np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1)
        pretoken_offsets = lengths_to_offsets(
            2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        )
        return (
            Ragged(ids, ends[pretoken_offsets])
            if pretoken_offsets[-1] == len(ends) - 1
            else self._encode_whole(words)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = Ragged(np.empty(0, self.id_type), np.zeros(1, np.int64))
