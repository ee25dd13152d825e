import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmart.llm.rows import iter_chunk_slices, rebatch_by_key
from sparkmart.llm.words import WORDS_AND_PUNCTUATION, TokenizedTexts, window_hashes
from tests.llm.corpus import words_of

PIECES = st.sampled_from(
    [" ", "\n", "\t\r", "a", "b", "\0", "é", "\u00a0", "abcdefgh", "z" * 31]
)
TEXTS = st.lists(st.lists(PIECES, max_size=25).map("".join), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, window_size):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    starts = tokenized.window_starts(window_size)
    expected = [
        " ".join(words[i : i + window_size])
        for words in map(words_of, texts)
        for i in range(len(words) - window_size + 1)
    ]
    assert [
        phrase.decode() for phrase in tokenized.phrases(starts, window_size)
    ] == expected
    hashes = window_hashes(tokenized.hashes(), window_size)[starts].tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None, database=None)
@given(TEXTS, st.randoms())
def test_masked_words_are_counted_grouped_into_spans_and_removed_per_text(texts, rng):
    text_masks = [[rng.random() < 0.6 for _ in words_of(text)] for text in texts]
    tokenized = TokenizedTexts([text.encode() for text in texts])
    mask = np.array(sum(text_masks, []), bool)
    assert tokenized.count_per_text(mask).tolist() == list(map(sum, text_masks))
    assert (
        tokenized.covered(*tokenized.span_ranges(tokenized.spans(mask))).tolist()
        == mask.tolist()
    )
    for text, text_mask, remaining in zip(
        texts, text_masks, tokenized.texts_without(mask).to_pylist(), strict=True
    ):
        assert (remaining is not None) == any(text_mask)
        assert words_of(text if remaining is None else remaining) == [
            word for word, is_masked in zip(words_of(text), text_mask) if not is_masked
        ]


def test_punctuation_can_be_tokenized_separately():
    tokenized = TokenizedTexts([b"Go!! on", "(é)".encode()], WORDS_AND_PUNCTUATION)
    tokens = [
        tokenized.data[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert (tokens, tokenized.counts.tolist()) == (
        ["Go", "!!", "on", "(", "é", ")"],
        [3, 3],
    )


def test_oversized_text_gets_its_own_chunk():
    texts = pa.array(["aa", None, "bb", "c" * 9, "", "", "", ""])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 4, 3)] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_rebatching_splits_on_key_boundaries():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4, 4])
    )
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"], 2)
    ] == [[1, 1], [2] * 4, [3], [4, 4]]
