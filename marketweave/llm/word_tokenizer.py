"""Batch tokenization that encodes each distinct word only once."""

from collections.abc import Sequence
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketweave.llm.hashing import is_white_space
from marketweave.llm.tasks import sizes_to_offsets

# Size limit of each worker's word cache, enough for about a million words.
CACHE_BYTES = 24 << 20

# Uncached words are encoded in batches, joined by a separator token, to avoid one call per word.
_SEPARATOR, _RUN_WORDS = "\x01", 64
_WORD_END = -1

_IS_WORD_TERMINATOR = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
_PROBE_TEXT = "It's 12.5%,  said Zoë:\n\n\tyes...\r\n  (really?!) done.\nBye "


class WordTokenizer:
    """A wrapper around a ``tokenizers`` model that caches token ids per word.

    Tokens must never span whitespace or a letter followed by punctuation, which holds for common
    word-level and byte-level models. A model is rejected if encoding a probe text word by word
    differs from encoding it whole.
    """

    def __init__(self, definition: str):
        self._definition, self._plain = definition, None
        self._for_runs = _load_tokenizer(definition)
        self.id_type = np.dtype(
            "<u2" if self._for_runs.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._for_runs.add_special_tokens([_SEPARATOR])
        self._separator_id = self._for_runs.token_to_id(_SEPARATOR)
        self._drops_space = np.array_equal(
            *(_ids(self._for_runs, t) for t in ("a", whitespace + "a"))
        )
        self._known = self._encode_anew(pa.array([], pa.string()))
        if not np.array_equal(
            self.encode([_PROBE_TEXT.encode()])[0], _ids(self._for_runs, _PROBE_TEXT)
        ):
            raise ValueError(
                "this tokenizer joins words, so they cannot be encoded one by one"
            )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        data = b"".join(texts)
        word_offsets = _word_offsets(np.frombuffer(data, np.uint8), text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).cast(pa.string())
        dict_encoded = (
            pc.ascii_ltrim_whitespace(words) if self._drops_space else words
        ).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        split_points = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets[1:])
        ]
        return np.split(ids.values.to_numpy(), split_points)[:-1]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using a least recently used (LRU) cache."""
        is_hit = pc.is_in(self._known["word"], words)
        hits = self._known.filter(is_hit)
        unused = self._known.filter(pc.invert(is_hit))
        new_entries = self._encode_anew(
            words.filter(pc.invert(pc.is_in(words, hits["word"])))
        )
        requested = pa.concat_batches([hits, new_entries])
        cache = pa.concat_batches([requested, unused])
        self._known = cache.slice(
            0, len(cache) * CACHE_BYTES // max(cache.nbytes, CACHE_BYTES)
        )
        return requested["ids"].take(pc.index_in(words, requested["word"]))

    def _encode_anew(self, words: pa.Array) -> pa.RecordBatch:
        batches = (
            words.slice(i, _RUN_WORDS).to_pylist()
            for i in range(0, len(words), _RUN_WORDS)
        )
        flat_ids = np.concatenate(
            [np.empty(0, np.int32), *map(self._encode_run, batches)]
        )
        word_ends = np.flatnonzero(flat_ids == _WORD_END)
        offsets = np.concatenate([[0], word_ends - np.arange(len(word_ends))])
        ids = pa.ListArray.from_arrays(
            offsets, flat_ids[flat_ids != _WORD_END].astype(self.id_type)
        )
        return pa.record_batch({"word": words, "ids": ids})

    def _encode_run(self, words: list[str]) -> np.ndarray:
        """Encode a batch of words into a flat id array with ``_WORD_END`` after each word."""
        ids = _ids(self._for_runs, _SEPARATOR.join([*words, ""]))
        if np.count_nonzero(ids == self._separator_id) == len(words):
            return np.where(ids == self._separator_id, _WORD_END, ids)
        # A word contains the separator; fall back to an unmodified tokenizer that reads it as text.
        self._plain = self._plain or _load_tokenizer(self._definition)
        return np.concatenate(
            [np.append(_ids(self._plain, word), _WORD_END) for word in words]
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word offsets, splitting at each text, whitespace run or punctuation after a letter."""
    is_space = is_white_space(data)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        _IS_WORD_TERMINATOR[data[1:]] & is_letter[:-1]
    )
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)
