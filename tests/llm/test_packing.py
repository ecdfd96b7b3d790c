"""Tests that packing preserves all token IDs, pads only the last sequence, and follows Hilbert curve order."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowsift.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from flowsift.llm.pretokens import resolve_tokenizer_path
from flowsift.llm.queries import END_ID, PACKING_TOKENIZER, packed_pieces
from flowsift.sources.tables import read_table
from tests.llm.corpora import collect_multiset


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
    ).tobytes()


def pack(docs_df, sequence_tokens):
    return pack_documents(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=END_ID,
        sequence_tokens=sequence_tokens,
    )


@pytest.mark.parametrize("n_dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip(odd_docs, odd_rows, ids_of):
    packed_df = pack(odd_docs, 500)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    unpacked = []
    n_tokens = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            n_tokens, 500
        ) and 0 < piece.length <= 500 - piece.offset
        if piece.start == 0:
            unpacked.append([piece.doc_id, bytearray()])
        assert len(unpacked[-1][1]) == 4 * piece.start
        unpacked[-1][1] += piece.ids
        n_tokens += piece.length
    assert Counter((i, bytes(ids)) for i, ids in unpacked) == Counter(
        (i, ids_of(text)) for i, text in odd_rows
    )
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )

    sequences = assemble_sequences(packed_df, 500).orderBy("sequence_id").collect()
    padding = bytes(-n_tokens % 500 * 4)
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(piece.ids for piece in pieces) + padding
    )


def test_packing_groups_similar_documents_regardless_of_partitioning(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    packed_df = pack(docs_df, 2048)
    columns = ("doc_id", "start", "sequence_id", "offset")
    assert collect_multiset(packed_df, *columns) == collect_multiset(
        pack(docs_df.repartition(5), 2048), *columns
    )
    ordered_df = (
        packed_df.filter("start = 0")
        .join(docs_df, "doc_id")
        .orderBy("sequence_id", "offset")
    )
    languages = np.array([row.lang for row in ordered_df.select("lang").collect()])
    assert (languages[1:] == languages[:-1]).mean() > (
        languages[:, None] == languages
    ).mean() + 0.2


def test_empty_input(no_docs):
    assert pack(no_docs, 8).collect() == []


def test_query_checksums_match_reference_tokenizer(spark, data_dir, prose, ids_of):
    encoded_docs = list(map(ids_of, prose))
    pieces = packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded_docs)) // 4
    for piece in pieces:
        encoded_doc = encoded_docs[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            encoded_doc[4 * piece.start : 4 * (piece.start + piece.length)]
        )
        assert piece.doc_tokens == len(encoded_doc) // 4
