"""Data builders and simple reference implementations for the corpus operator tests."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsift.runtime import create_small_table, stage

# Synthetic texts that cover edge cases in encoding, whitespace and special token handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n\r\n \n",
    "x",
    "Two Words",
    "It's 3.14, isn't it?  <|endoftext|>a<|startoftext|> <|ENDOFTEXT|>\n\n done ",
    "ÉTÉ été İ, ΟΔΟΣ. 日本語の文。 😀, a\xa0 b\x1c c\x00d e\N{COMBINING ACUTE ACCENT}!",
    "y" * 5000,
]
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = [
    "row",
    "node",
    "bucket",
    "count",
    "window",
    "part",
    "draw",
    "_salt",
    "_bucket",
    "a.b",
    "N_TOKENS",
    "score",
    "shard",
    "size",
    "n_lines",
    "contaminated",
    "start",
    "fingerprint",
    "segments",
    "key",
    "first",
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CLASHING_COLUMNS])


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Stage a multi-file documents table with some null metadata and extra columns with clashing names."""
    data = [
        (
            i,
            text,
            ("en", "fr", None)[n % 3],
            ("hot", None)[n % 7 == 0],
            text and len(text) or None,
        )
        for n, (i, text) in enumerate(rows)
    ]
    df = create_small_table(
        spark,
        data,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return stage(with_clashing_columns(df))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def find_component_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest ID in each row's connected component."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        expanded := reachable.astype(np.float32) @ reachable.astype(np.float32) > 0,
        reachable,
    ):
        reachable = expanded
    return [
        min((ids[k] for k in np.flatnonzero(row) if ids[k] is not None), default=None)
        for row in reachable
    ]


def assert_gradients_match(
    loss, weights: dict[str, np.ndarray], gradients: dict[str, np.ndarray]
) -> None:
    """Check the gradients against central finite differences along a random direction for each weight."""
    rng = np.random.default_rng(0)
    for name, weight in weights.items():
        direction = 1e-6 * rng.standard_normal(weight.shape)
        loss_delta = loss(weights | {name: weight + direction}) - loss(
            weights | {name: weight - direction}
        )
        np.testing.assert_allclose(
            (gradients[name] * direction).sum(), loss_delta / 2, rtol=1e-4, err_msg=name
        )
