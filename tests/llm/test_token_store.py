import io
import os
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.grammar import compress
from quotemill.llm.token_file import TokenFileReader, TokenFileWriter
from quotemill.llm.token_store import (
    read_token_spans,
    read_token_store,
    write_token_store,
)
from quotemill.llm.tokenizing import TextEncoder
from tests.llm.support import documents, make_df, random_text
from tests.support import assert_rows, require_env_folder

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u2003\u0301\x00aAÉßµªΣİ1.,?'日😀",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(require_env_folder("TOKENIZER_DIR"), name)


def reference_token_ids(tokenizer, texts):
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def forgetful_encoder():
    return TextEncoder(
        Path(tokenizer_file()).read_text("utf-8"), by_words=True, cache_words=10
    )


@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=300),
    st.integers(0, 300),
    st.integers(0, 300),
)
def test_grammar_expands_any_token_range(ids, start, stop):
    grammar = compress(np.array(ids * 2, np.uint32), min_uses=2, min_gain=0)
    assert grammar.expand().tolist() == ids * 2
    assert grammar.expand(start, stop).tolist() == (ids * 2)[start:stop]


@pytest.mark.parametrize(
    "ids", [[7] * 10_000, list(range(100)) * 100], ids=["one run", "a repeated passage"]
)
def test_repeated_tokens_compress_into_nested_rules(ids):
    grammar = compress(np.array(ids, np.uint32))
    assert sum(map(len, grammar)) < len(ids) / 10
    assert grammar.rule_lengths.max() >= 100


def test_token_file_reads_ranges_across_shards():
    ids = np.random.default_rng(0).integers(0, 3, 256, np.uint32)
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, shard_tokens=64)
    writer.add(pa.array([-5, None, 2**62]), ids, np.array([1, 191, 64]))
    writer.finish()
    reader = TokenFileReader(io.BytesIO(stream.getvalue()))
    assert reader.doc_ids.to_pylist() == [-5, None, 2**62]
    assert [len(ids) for _, ids in reader.documents()] == [1, 191, 64]
    assert all(
        np.array_equal(reader.read(start, start + 70), ids[start : start + 70])
        for start in range(260)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    ids, lengths = forgetful_encoder.encode(pa.array(texts, pa.string()), 1)
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == reference_token_ids(tokenizer, texts)


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(
            Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8"), by_words=True
        )


def test_round_trip_and_random_access_with_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-1, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, random_text(2, 30_000)),
    ]
    rows += [(doc_id, random_text(doc_id)) for doc_id in range(3, 30)]
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    manifest = write_token_store(
        documents(spark, reversed(rows)),
        str(tmp_path),
        tokenizer_path,
        1,
        shard_tokens=1_000,
    )
    assert manifest.count() > 1
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "000000-lost.tokens").write_bytes(b"cut off")

    ids = reference_token_ids(
        Tokenizer.from_file(tokenizer_path), [text for _, text in rows]
    )
    offsets = accumulate(map(len, ids), initial=0)
    stored_df = read_token_store(spark, str(tmp_path)).select("doc_id", "start", "ids")
    assert_rows(stored_df, zip((doc_id for doc_id, _ in rows), offsets, ids))

    stream = list(chain.from_iterable(ids))
    spans = [(-3, 4), (990, 3_010), (5, 10**15), (len(stream) - 1, len(stream))]
    spans_df = make_df(
        spark,
        "start long, stop long",
        [*spans, spans[0], (7, 7), (None, 3), (len(stream), 10**9)],
    )
    assert_rows(
        read_token_spans(spans_df, str(tmp_path)),
        [(start, stop, stream[max(start, 0) : stop]) for start, stop in spans],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        queries.store_tokens(
            documents(spark, []), str(tmp_path), require_env_folder("TOKENIZER_DIR")
        ).count()
        == 0
    )


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    ids = reference_token_ids(tokenizer, docs["text"])
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids]
    expected = zip(
        docs["doc_id"], accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_rows(queries.store_corpus_tokens(spark, sample_dir), expected)
