"""Tests that injected benchmark items are flagged and clean documents are not. Leaks and questions are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowsift.llm.decontamination import (
    Settings,
    lcs_lengths,
    find_leaks,
    flag_contaminated,
)
from flowsift.llm.latent import Passages, Vocabulary, compute_idf, fit_latent_basis
from flowsift.llm.queries import benchmark_contamination
from flowsift.runtime import create_small_table
from tests.llm.corpora import collect_multiset, documents


def normal(text: str) -> str:
    return " ".join(["", *re.findall(r"\w+", text.lower()), ""])


def make_benchmark(spark, rows):
    return create_small_table(spark, rows, "item_id long, text string")


@pytest.fixture(scope="module")
def items(data_dir):
    return pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()


@pytest.fixture(scope="module")
def clean(prose, items):
    return [
        text
        for text, norm in zip(prose, map(normal, prose))
        if not any(normal(item) in norm for item in items)
    ]


def test_bit_parallel_lcs_matches_dynamic_programming():
    short, long = np.split(
        np.random.default_rng(0).integers(6, size=(10, 154)), [64], axis=1
    )
    for left, right, actual in zip(short, long, lcs_lengths(short, long)):
        dp = np.zeros((65, 91), int)
        for i, j in np.ndindex(64, 90):
            dp[i + 1, j + 1] = max(
                dp[i, j] + (left[i] == right[j]), dp[i, j + 1], dp[i + 1, j]
            )
        assert actual == dp[-1, -1]


def test_distributed_svd_approximates_exact_svd(spark, prose, items):
    texts = documents(spark, enumerate(prose[:30])).select("text")
    queries = Passages.of(pa.array(items))
    idf, n_passages = compute_idf(texts)
    vocabulary = Vocabulary.of(queries, idf)
    blocks = []
    terms = np.flatnonzero(vocabulary.columns >= 0)
    for passages in (Passages.of(pa.array(prose[:30])), queries):
        rows = [
            np.isin(terms, row) * idf[terms] / np.linalg.norm(idf[row])
            for row in passages.terms
        ]
        blocks.append(np.array(rows) / len(rows) ** 0.5)
    matrix = np.vstack(blocks)
    basis = fit_latent_basis(
        texts, n_passages, queries, vocabulary, rank=10, n_scans=4, seed=0
    )
    np.testing.assert_allclose(basis.T @ basis, np.eye(10), atol=1e-5)
    assert ((matrix @ basis) ** 2).sum() > 0.97 * (
        np.linalg.svd(matrix, compute_uv=False)[:10] ** 2
    ).sum()


@pytest.mark.parametrize("settings", [Settings(rank=24), Settings(block_bytes=5000)])
def test_detects_copies_and_paraphrases(spark, clean, items, settings):
    rng = random.Random(0)

    def paraphrase(item: str) -> str:
        edits = {2: "{} indeed", 5: "otherwise", 7: ""}
        return " ".join(
            edits.get(position % 9, "{}").format(word)
            for position, word in enumerate(item.split())
        )

    def inject(passage: str) -> str:
        doc_words = rng.choice(clean).split(" ")
        position = rng.randrange(len(doc_words) + 1)
        return " ".join([*doc_words[:position], passage, *doc_words[position:]])

    transforms = [
        str,
        lambda item: "“" + normal(item).title().replace(" ", ";\n ") + "”",
        paraphrase,
    ]
    rows = [
        (1000 * (n + 1) + i, inject(fn(item)))
        for n, fn in enumerate(transforms)
        for i, item in enumerate(items)
    ]
    docs = documents(spark, [*enumerate(clean), *rows])
    leaks = collect_multiset(
        find_leaks(docs, make_benchmark(spark, enumerate(items)), settings=settings),
        "doc_id",
        "item_id",
    )
    assert leaks == Counter((i, i % 1000) for i, _ in rows)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "which lighthouse keeper of the northern skerries first charted the tidal caves below the old harbour"
    paraphrase = "name the lighthouse keeper from those northern skerries who charted all tidal caves under an old harbour"
    benchmark = create_small_table(
        spark,
        [(1, question, "Orla Venn")],
        "item_id long, text string, solution string",
    )
    texts = [
        f"{paraphrase}? It was Venn, Orla.",
        f"{paraphrase}? Nobody knows.",
        "Orla Venn",
        question,
    ]
    docs = documents(spark, enumerate(texts))
    assert collect_multiset(
        find_leaks(docs, benchmark, "solution"), "doc_id", "has_answer"
    ) == {(0, True): 1, (3, False): 1}


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_rows, as_if_large):
    item = "seven purple herons quietly audited the marmalade reserves on a tuesday"
    longest = max((text or "" for _, text in odd_rows), key=len)
    rows = [*odd_rows, (90, f"{longest} {item}"), (None, item), (91, item), (91, item)]
    benchmark = make_benchmark(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "Two Words")],
    )
    flagged = collect_multiset(
        flag_contaminated(documents(spark, rows), benchmark),
        "doc_id",
        "contaminated",
        "n_items",
        "row",
    )
    assert flagged == Counter(
        (i, item in (text or ""), 2 * (item in (text or "")), "mine")
        for i, text in rows
    )


def test_empty_tables(spark, no_docs, items):
    assert (
        flag_contaminated(no_docs, make_benchmark(spark, enumerate(items))).collect()
        == []
    )
    assert (
        not flag_contaminated(
            documents(spark, [(1, items[0])]), make_benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_query_matches_naive_substring_search(spark, data_dir, prose, clean):
    expected = Counter((i, text not in clean) for i, text in enumerate(prose))
    assert (
        collect_multiset(
            benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
