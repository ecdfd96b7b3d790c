"""Tests that token counts match the reference tokenizer for every lookup tier."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowsift.llm.arrays import ABSENT, HashTable
from flowsift.llm.pretokens import PieceEncoder, load_encoder, resolve_tokenizer_path
from flowsift.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from flowsift.llm.token_counts import TokenCounter
from tests.llm.corpora import collect_multiset

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WIDE_SPACES = [
    chr(code) for code in (0x85, 0xA0, 0x1680, 0x180E, 0x2003, 0x2028, 0x205F, 0x3000)
]
FRAGMENTS = [
    *" \n\t\r\x1c'.,<|=sAtéİΣ×19",
    chr(0x301),
    chr(0x338),
    "'ll",
    "<|endoftext|>",
    " the",
    *WIDE_SPACES,
]
SPACINGS = [" ", "  ", "\N{LOWER ONE EIGHTH BLOCK}", "</s>", "word"]


@cache
def tokenizers(name: str) -> tuple[PieceEncoder, Tokenizer]:
    return load_encoder(resolve_tokenizer_path(name), capacity=64), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


@cache
def sentencepiece() -> tuple[PieceEncoder, SentencePieceProcessor]:
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    return load_encoder(path, capacity=64), SentencePieceProcessor(model_file=path)


def library_count(text: str | None) -> int:
    return len(
        tokenizers(COUNTING_TOKENIZER)[1].encode(text or "", add_special_tokens=False)
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
        ).map("".join)
    )
)
def test_piece_encoding_matches_full_text_encoding(name, texts):
    encoder, reference = tokenizers(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(SPACINGS) | st.sampled_from(FRAGMENTS), max_size=30
        ).map("".join)
    )
)
def test_piece_encoding_matches_full_text_sentencepiece_encoding(texts):
    encoder, reference = sentencepiece()
    expected = [reference.encode(text) for text in texts]
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_edge_case_counts_match_sentencepiece(odd_docs, odd_rows):
    counts_df = TokenCounter.fit(
        odd_docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).apply(odd_docs)
    expected = Counter(
        (i, len(sentencepiece()[1].encode(text or ""))) for i, text in odd_rows
    )
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == expected


def test_rejects_unknown_tokenizer_file_type():
    with pytest.raises(ValueError, match="tokenizer file type"):
        load_encoder("vocabulary.txt")


def test_rejects_tokenizer_that_merges_across_piece_boundaries(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="does not split"):
        load_encoder(str(tmp_path / "other.json"))


def test_hash_table_resolves_collisions():
    keys = np.arange(1, 200, dtype=np.uint64) << 20
    table = HashTable.of(keys[:100], np.arange(100))
    assert table.get(keys).tolist() == [*range(100), *[ABSENT] * 99]


@pytest.mark.parametrize(
    "table_entries, cache_entries", [(2**16, 2**20), (5, 5), (0, 2**20)]
)
def test_edge_case_counts_match_reference_tokenizer(
    odd_docs, odd_rows, table_entries, cache_entries
):
    counter = TokenCounter.fit(
        odd_docs,
        resolve_tokenizer_path(COUNTING_TOKENIZER),
        table_entries,
        cache_entries,
    )
    counts_df = counter.apply(odd_docs, limit=2)
    reference_counts = [
        (i, len((text or "").encode()), library_count(text)) for i, text in odd_rows
    ]
    expected = Counter((*row, row[2] > 2, "mine") for row in reference_counts)
    assert (
        collect_multiset(
            counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit", "row"
        )
        == expected
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input(no_docs):
    assert (
        TokenCounter.fit(no_docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
        .apply(no_docs)
        .collect()
        == []
    )


def test_query_counts_tokens_for_all_documents(spark, data_dir, prose):
    expected = Counter((i, n, n > 512) for i, n in enumerate(map(library_count, prose)))
    assert (
        collect_multiset(
            token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )
