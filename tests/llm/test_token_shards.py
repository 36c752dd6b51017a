"""Tests that shards decode to exactly the tokenizer's ids, both in full and from any offset."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from company_sync.llm import token_shards
from company_sync.llm.grammar import compress
from company_sync.llm.queries import get_tokenizer_path
from company_sync.llm.token_shards import (
    Shard,
    encode_shard,
    read_token_shards,
    write_token_shards,
)
from company_sync.llm.tokenizing import Encoder
from tests.llm.corpus import make_df, generate_prose

FRAGMENTS = [
    *"a B7 .,'!\n\t\r\x00\x1c\x85\xa0 　é中क😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path().with_name(request.param)
    return Encoder(
        path.read_text(encoding="utf-8"), remembered_bytes=2000
    ), Tokenizer.from_file(str(path))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40)),
        max_size=12,
    ),
    st.data(),
)
def test_any_range_expands_to_original_tokens(runs, data):
    tokens = np.array(
        [token for phrase, repeats in runs for token in phrase * repeats], np.uint32
    )
    grammar, symbols = compress(tokens)
    start, stop = sorted(data.draw(st.integers(0, len(tokens))) for _ in range(2))
    assert grammar.expand(symbols, 0, len(tokens)).tolist() == tokens.tolist()
    assert grammar.expand(symbols, start, stop).tolist() == tokens[start:stop].tolist()


def test_grammar_rules_nest_and_track_expanded_lengths():
    grammar, symbols = compress(np.array([7, 8, 9] * 4096, np.uint32))
    assert (
        len(symbols) < 20
        and len(grammar.rules) < 20
        and grammar.rule_lengths.max() >= 3 * 512
    )


@pytest.mark.parametrize("vocabulary", [50, 200_000])
def test_random_access_with_narrow_and_wide_symbols(vocabulary):
    rng = np.random.default_rng(0)
    tokens = np.concatenate(
        [rng.integers(vocabulary, size=60_000), rng.integers(9, size=30_000)]
    ).astype(np.uint32)
    data = encode_shard(
        pa.array([None, 5], pa.int64()), tokens, np.array([0, 1000, len(tokens)])
    )
    shard = Shard(pa.BufferReader(b"padding" + data), len("padding"))

    assert shard.doc_ids.to_pylist() == [None, 5] and np.array_equal(
        shard.document(1), tokens[1000:]
    )
    for start, stop in [
        (0, 0),
        (len(tokens), len(tokens)),
        *np.sort(rng.integers(len(tokens), size=(30, 2))),
    ]:
        assert np.array_equal(shard.tokens(start, stop), tokens[start:stop])
    with pytest.raises(IndexError):
        shard.tokens(0, len(tokens) + 1)


def test_round_trip_across_multiple_files_and_shards(spark, tmp_path, like_a_cluster):
    edge_cases = [None, "", "a <|endoftext|> b", generate_prose(0, 40_000)]
    rows = list(
        enumerate(
            edge_cases + [generate_prose(seed, 300) for seed in range(60)], start=-3
        )
    )
    rows = [(None, "no id"), *rows[:10], rows[9], *rows[10:]]
    documents_df = make_df(spark, reversed(rows), clashing=["start", "part"])

    index = write_token_shards(
        documents_df, str(tmp_path), get_tokenizer_path(), 2, shard_text_bytes=6000
    ).collect()

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    assert (
        sorted(
            map(tuple, read_token_shards(spark, str(tmp_path)).collect()),
            key=lambda row: row[1],
        )
        == expected
    )
    assert 1 < len({shard.file for shard in index}) < len(index)
    largest_shard = max(index, key=lambda shard: shard.n_tokens)
    assert largest_shard.n_bytes < 1.5 * largest_shard.n_tokens


def test_partial_file_from_failed_task_is_ignored(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(doc_ids, tokens, offsets):
        if doc_ids[0].as_py() == 5 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return encode_shard(doc_ids, tokens, offsets)

    monkeypatch.setattr(token_shards, "encode_shard", fail_on_first_attempt)
    documents_df = make_df(spark, [(doc_id, "a") for doc_id in range(10)])
    index_df = write_token_shards(
        documents_df, str(tmp_path), get_tokenizer_path(), 2, shard_text_bytes=1
    )

    assert (
        len(list(tmp_path.glob("*.tokens")))
        == index_df.select("file").distinct().count() + 1
    )
    decoded_df = read_token_shards(spark, str(tmp_path)).select("doc_id", "start")
    assert sorted(map(tuple, decoded_df.collect())) == [
        (doc_id, 2 * doc_id) for doc_id in range(10)
    ]


def test_empty_input(spark, tmp_path):
    assert (
        write_token_shards(
            make_df(spark, []), str(tmp_path), get_tokenizer_path(), 2
        ).count()
        == 0
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0
