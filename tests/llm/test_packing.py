"""Test that packing emits each token once, with fixed piece counts per class and little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from atlasmill.llm.packing import HarmonicPacker, pack_documents
from atlasmill.llm.queries import WORD_BPE, packed_pieces
from atlasmill.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_texts,
    pack_uint32,
    collect_rows,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def pack_sequences(docs_df, **options):
    return pack_documents(
        docs_df, resolve_tokenizer_path(WORD_BPE), end_id=1, capacity=96, **options
    )


@pytest.mark.parametrize("max_padding", [0, 0.02, 1])
def test_full_sequence_holds_k_pieces_of_size_class_k(max_padding):
    packer = HarmonicPacker(2048, max_padding)
    lengths = np.random.default_rng(0).lognormal(6, 1.3, 3000).astype(int) + 1
    full_sequences = [
        seq for n, size in enumerate(lengths) for seq in packer.add(n, np.zeros(size))
    ]
    for pieces in full_sequences:
        assert {2048 // len(piece.ids) for piece in pieces} == {len(pieces)}
        assert sum(len(piece.ids) for piece in pieces) >= 2048 * (1 - max_padding)
    all_pieces = [
        piece for pieces in full_sequences + packer.close() for piece in pieces
    ]
    assert sum(len(piece.ids) for piece in all_pieces) == lengths.sum()
    if max_padding == 1:
        assert len(all_pieces) == np.ceil(lengths / 2048).sum()


def test_edge_case_documents_can_be_reconstructed(spark):
    texts = make_edge_case_texts()
    sequences_df = pack_sequences(
        with_conflicting_columns(documents(spark, texts), "ids", "pieces"), pad_id=9
    )
    rows = collect_rows(sequences_df)
    pieces_by_doc = defaultdict(dict)
    for row in rows:
        ids, offset = np.frombuffer(row["ids"], "<u4").tolist(), 0
        for piece in row["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            pieces_by_doc[piece["doc_id"]][piece["start"]] = ids[
                piece["offset"] : offset
            ]
        assert offset == row["n_tokens"] <= 96
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [9] * (96 - offset))
    for doc_id, text in enumerate(texts):
        reconstructed = [
            id_ for _, ids in sorted(pieces_by_doc[doc_id].items()) for id_ in ids
        ]
        assert reconstructed == [*reference_token_ids(WORD_BPE, text), 1]
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    assert "Exchange" not in get_physical_plan(sequences_df)


def test_packs_duplicates_and_null_ids_independently_of_input_order(spark):
    texts = ["one two", "one two", None, "three"]
    ids = [4, 4, None, None]
    forward_rows, reversed_rows = (
        collect_rows(
            pack_sequences(documents(spark, texts[::step], ids[::step]).coalesce(1))
        )
        for step in (1, -1)
    )
    assert forward_rows == reversed_rows
    assert Counter(piece["doc_id"] for piece in forward_rows[0]["pieces"]) == {
        4: 2,
        None: 2,
    }


def test_empty_table(spark):
    assert pack_sequences(documents(spark, [])).collect() == []


def test_query_packs_every_token_with_little_padding(spark, sample_dir):
    tokens_by_doc = {
        id_: [*reference_token_ids(WORD_BPE, text), 1]
        for id_, text in load_sample_texts(sample_dir).items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for row in collect_rows(packed_pieces(spark, sample_dir), "start"):
        token_ids = tokens_by_doc[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            doc_offsets[row["doc_id"]],
            len(token_ids),
        )
        assert row["ids_crc32"] == zlib.crc32(
            pack_uint32(token_ids[row["start"] :][: row["length"]])
        )
        doc_offsets[row["doc_id"]] += row["length"]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.9 * 2048 * len(sequence_lengths)
