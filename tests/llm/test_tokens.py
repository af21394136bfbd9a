"""Tests for chunked encoding and prefix counts against full-text encoding by ``tokenizers``."""

import json
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm import queries, tokenizing
from logloom.llm.prefix_counts import (
    PrefixCounter,
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_counts,
)
from logloom.llm.tokenizing import Encoder, splits_at_words, tokenizer_file
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    random_fragment_text,
    edge_case_documents,
    make_text_block,
    with_clashing_columns,
)


def read_tokenizer_definition(name):
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


def reference_token_ids(tokenizer, texts):
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def assert_encoding_matches_reference(tokenizer_json, text_batches):
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in text_batches:
        ids, offsets = encoder.encode(make_text_block(texts), end_id=7)
        expected = [
            [*token_ids, 7] for token_ids in reference_token_ids(tokenizer, texts)
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition(queries.BYTE_TOKENIZER))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_chunked_encoding_matches_reference_with_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 5000)
    assert splits_at_words(read_tokenizer_definition(name))
    batches = [
        ["", *(random_fragment_text(300 * n + i, 40) for i in range(300)), ""]
        for n in range(4)
    ]
    assert_encoding_matches_reference(
        read_tokenizer_definition(name), [[""], *batches, [" ", "\n"]]
    )


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_definition(queries.BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not splits_at_words(json.dumps(config))
    assert_encoding_matches_reference(
        json.dumps(config), [["one, two\nthree", "", random_fragment_text(1, 50)]]
    )
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(json.dumps(config))


def test_prefix_counts_match_encoding_each_prefix(byte_tokenizer):
    texts = [
        "",
        "they're  \n\n we'll <|endoftext|> x",
        *(random_fragment_text(seed, 14) for seed in range(400)),
    ]
    token_deltas = PrefixCounter(
        read_tokenizer_definition(queries.BYTE_TOKENIZER)
    ).steps(make_text_block(texts))
    for text, delta_bytes in zip(texts, token_deltas.to_pylist()):
        prefixes = [text[: length + 1] for length in range(len(text))]
        expected = [len(ids) for ids in reference_token_ids(byte_tokenizer, prefixes)]
        assert (
            list(accumulate(np.frombuffer(delta_bytes, np.int8).tolist())) == expected
        ), text


def test_prefix_counts_and_truncation_handle_edge_case_documents(spark, byte_tokenizer):
    def count_tokens(text):
        return len(byte_tokenizer.encode(text, add_special_tokens=False))

    docs = with_clashing_columns(
        make_documents_df(spark, edge_case_documents()), "n_tokens", "token_steps"
    )
    counts_df = with_prefix_counts(
        docs, tokenizer_file(queries.BYTE_TOKENIZER), budget=9
    )
    token_deltas = F.col("token_steps")
    rows = counts_df.select(
        "*",
        tokens_in_prefix(token_deltas, F.lit(25)).alias("in_25"),
        tokens_in_prefix(token_deltas, F.lit(None).cast("int")).alias("in_null"),
        truncate_to_budget(F.col("text"), token_deltas, F.lit(9)).alias("cut"),
    ).collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        text = row.text or ""
        max_prefix_length = max(
            n for n in range(min(len(text), 300) + 1) if count_tokens(text[:n]) <= 9
        )
        assert (row.n_tokens, row.in_25, row.in_null) == (
            count_tokens(text),
            count_tokens(text[:25]),
            None,
        )
        assert (row.chars_in_budget, row.cut or "") == (
            max_prefix_length,
            text[:max_prefix_length],
        )
        assert row["odd.name"] == "extra"


def test_prefix_counts_on_empty_input_return_no_rows(spark):
    path = tokenizer_file(queries.BYTE_TOKENIZER)
    assert (
        with_prefix_counts(make_documents_df(spark, []), path, budget=9).collect() == []
    )


def test_token_counts_query_matches_reference_tokenizer(
    spark, data_root, byte_tokenizer
):
    data_dir = f"{data_root}/sf0.001"
    docs = queries.read_table(spark, data_dir, "documents").collect()
    token_counts = map(
        len, reference_token_ids(byte_tokenizer, [doc.text for doc in docs])
    )
    expected = {
        (doc.doc_id, len(doc.text.encode()), n, n > 512): 1
        for doc, n in zip(docs, token_counts)
    }
    result = queries.token_counts(spark, data_dir)
    assert (
        collect_multiset(result, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )
