"""Small corpus fixtures for the corpus operator tests. All inline texts are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def prose(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def odd_rows(prose: list[str]) -> list[tuple[int | None, str | None]]:
    """Return regular and edge-case rows, including a text over 1 MB, duplicate texts, rows and IDs, and null IDs."""
    texts = [
        *prose[:40],
        *EDGE_CASE_TEXTS,
        "\n".join(prose[40:] * 3),
        prose[0],
        prose[0],
    ]
    return [
        *enumerate(texts),
        (1, prose[1]),
        (2, "another text of id two"),
        (None, prose[3]),
        (None, None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_rows: list) -> DataFrame:
    return documents(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
