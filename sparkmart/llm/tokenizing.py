"""Encode texts as token ids using a Hugging Face ``tokenizers`` definition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparkmart.llm.words import offsets

# Size limit of the word cache. Above it, the newer half is evicted, since frequent words tend to be cached first.
MAX_REMEMBERED_BYTES = 40 * 2**20

_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Pre-tokenization splits before whitespace, and before these punctuation marks when they follow a letter.
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_IS_PUNCTUATION = bytes(byte in b"!#$%&*,.:;?" for byte in range(256))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))

_PROBE_TEXT = " Two  words,\tit's 12 3\n\n(e\u0301 \u0301) a!b#c$d%e&f*g,h.i:j;k?'s so... AΣ a\v\f\rb "


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    With ``by_word``, each distinct word is encoded once and cached, which is many times faster. This gives the same
    ids only if the tokenizer drops whitespace and never merges a letter with the punctuation after it. A tokenizer
    that fails this check on the probe texts is rejected with a ``ValueError``.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._remembered: list[tuple[pa.Array, pa.ListArray]] = []
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = [text.encode() for text in (_PROBE_TEXT, *added_tokens)]
        if by_word and self._word_by_word(probes) != self._text_by_text(probes):
            raise ValueError(
                "this tokenizer looks beyond a word, so it can't be applied word by word"
            )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        return self._word_by_word(texts) if self._by_word else self._text_by_text(texts)

    def _text_by_text(self, texts: list[bytes]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            _TOKEN_IDS_TYPE,
        )

    def _word_by_word(self, texts: list[bytes]) -> pa.ListArray:
        words, text_bounds = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_bounds), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct ``words``, encoding and caching any cache misses."""
        cached_words = pa.chunked_array(
            [words for words, _ in self._remembered], words.type
        )
        match_indices = pc.index_in(cached_words, words)
        hit_ids = pa.chunked_array(
            [ids for _, ids in self._remembered], _TOKEN_IDS_TYPE
        ).filter(match_indices.is_valid())
        hits = match_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        new_words = words.take(misses)
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_words, batches), _TOKEN_IDS_TYPE
        ).combine_chunks()

        self._remembered.append((new_words, new_ids))
        if (
            sum(array.nbytes for pair in self._remembered for array in pair)
            > MAX_REMEMBERED_BYTES
        ):
            del self._remembered[len(self._remembered) // 2 :]
        return pa.concat_arrays([*hit_ids.chunks, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        decoded_words = [
            word.decode(errors="replace").lstrip(" ") for word in words.to_pylist()
        ]
        encoding = self._tokenizer.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            offsets(lengths), pa.array(encoding.ids, pa.uint32())
        )


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping any leading space on each word.

    Returns the flattened words and their offsets: the index of each text's first word, then the total word count.
    """
    data = b" ".join([b"", *texts, b""]).translate(_WHITESPACE_TO_SPACES)
    is_word_start = np.frombuffer(data, np.uint8) == ord(" ")
    is_letter, is_punct = (
        np.frombuffer(data.translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION)
    )
    is_word_start[1:] |= is_letter[:-1] & is_punct[1:]
    bounds = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return words, np.searchsorted(bounds, offsets([len(text) + 1 for text in texts]))
