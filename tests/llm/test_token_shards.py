from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkmart.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from sparkmart.llm.token_shards import TokenShard, read_token_shards, write_token_shards
from sparkmart.llm.tokenizing import Encoder
from sparkmart.llm.words import offsets
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

PIECES = [
    *" \n\t\x1c\x85\u00a0\u2003,.!?'#<>|aAsé1Σİ\u0301😀",
    "'re",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def word_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoders(word_file) -> tuple[Encoder, Tokenizer]:
    return Encoder(
        Path(word_file).read_text(encoding="utf-8"), by_word=True
    ), Tokenizer.from_file(word_file)


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(1)
    blocks = [
        rng.integers(0, 2**width, BLOCK_SIZE) + min(width * 1000, 2**32 - 2**width)
        for width in range(33)
    ]
    with_outliers = [
        np.where(
            rng.random(BLOCK_SIZE) < 0.05, rng.integers(0, 2**32, BLOCK_SIZE), block
        )
        for block in blocks
    ]
    values = np.concatenate([*blocks, *with_outliers, [2**32 - 1, 0, 7]])
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 64)
    values[5] = 1000 + (0x1234 << 2 | 1)
    data, _ = encode_blocks(values, 90)
    assert data.tobytes() == (1000).to_bytes(4, "little") + bytes(
        [2, 1, 3] + [0b11100100] * 64 + [5, 0x34, 0x12]
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=15).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected


def test_words_are_reencoded_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr("sparkmart.llm.tokenizing.MAX_REMEMBERED_BYTES", 4000)
    encoder, tokenizer = encoders
    for text in (random_text(seed, 50, 300) for seed in range(20)):
        assert (
            encoder.encode([text.encode()])[0].as_py()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(
    spark, tokenizer_dir, tmp_path
):
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    docs_df = documents(spark, [(1, "Two  words\n")])
    with pytest.raises(ValueError, match="word by word"):
        write_token_shards(docs_df, str(tmp_path), tokenizer_path, 50256, by_word=True)
    write_token_shards(docs_df, str(tmp_path), tokenizer_path, 50256)
    ids = np.frombuffer(
        read_token_shards(spark, str(tmp_path)).first().ids, "<u4"
    ).tolist()
    assert (Tokenizer.from_file(tokenizer_path).decode(ids[:-1]), ids[-1]) == (
        "Two  words\n",
        50256,
    )


def test_shards_contain_all_rows_sorted_by_doc_id(
    spark, many_tasks, word_file, encoders, tmp_path
):
    rows = [*((i, random_text(i, i)) for i in range(80)), *edge_case_rows()]
    shard_dir = tmp_path / "a 100% b"
    docs_df = with_clashing_columns(documents(spark, rows))
    manifest_df = write_token_shards(
        docs_df, str(shard_dir), word_file, 1, by_word=True
    )
    stored_rows = read_token_shards(spark, str(shard_dir)).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = [
        (doc_id, encoders[1].encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    all_tokens = [token for _, ids in actual for token in ids]
    shards = manifest_df.collect()
    assert len(shards) > 1 and sum(shard.n_tokens for shard in shards) == len(
        all_tokens
    )
    for shard in shards:
        start, stop = shard.n_tokens // 3, shard.n_tokens
        with pa.OSFile(str(shard_dir / shard.shard)) as file:
            assert (
                TokenShard(file).ids(start, stop).tolist()
                == all_tokens[shard.start + start : shard.start + stop]
            )


def test_heavily_duplicated_row_is_distributed_across_shards(
    spark, many_tasks, word_file, tmp_path
):
    skewed_df = spark.range(800, numPartitions=8).selectExpr(
        "7 as doc_id", "'again' as text"
    )
    assert (
        max(
            shard.n_docs
            for shard in write_token_shards(
                skewed_df, str(tmp_path), word_file, 1
            ).collect()
        )
        <= 200
    )


def test_empty_input_writes_no_shards_and_non_empty_directory_is_rejected(
    spark, word_file, tmp_path
):
    assert write_token_shards(
        documents(spark, []), str(tmp_path), word_file, 1
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="not empty"):
        write_token_shards(documents(spark, []), str(tmp_path), word_file, 1)


@pytest.mark.parametrize("content", [b"", b"\0" * 100])
def test_rejects_truncated_shard(content):
    with pytest.raises(ValueError, match="complete"):
        TokenShard(pa.BufferReader(content))
