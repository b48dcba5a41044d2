import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from airledger.llm.packing import (
    Piece,
    assemble_sequences,
    pack_documents,
    plan_windows,
)
from airledger.llm.queries import default_tokenizer, packed_pieces
from tests.llm.support import make_edge_case_rows, generate_text, read_sample_rows
from tests.support import to_sorted_tuples


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def assert_contiguous(pieces, offset_column):
    starts = np.cumsum([0, *(piece.length for piece in pieces[:-1])])
    assert [piece[offset_column] for piece in pieces] == starts.tolist()


@given(st.lists(st.integers(1, 200)))
def test_plan_windows_assigns_each_token_once_and_limits_padding(sizes):
    windows = plan_windows(sizes, (16, 32, 64), max_padding=2)
    pieces = [piece for tier in windows.values() for window in tier for piece in window]
    assigned_tokens = sorted(
        (p.row, p.start + k) for p in pieces for k in range(p.length)
    )
    assert assigned_tokens == [
        (row, k) for row, size in enumerate(sizes) for k in range(size)
    ]
    padding = {
        t: sorted(t - sum(p.length for p in w) for w in tier)
        for t, tier in windows.items()
    }
    assert not any(padding[16] + padding[32])
    assert all(0 <= pad_length <= 2 for pad_length in padding[64][:-1])


def test_short_documents_fill_large_windows_before_small_windows():
    assert plan_windows([50, 14, 20, 12, 9, 7], (16, 32, 64), max_padding=0) == {
        64: [[Piece(0, 0, 50), Piece(1, 0, 14)]],
        32: [[Piece(2, 0, 20), Piece(3, 0, 12)]],
        16: [[Piece(4, 0, 9), Piece(5, 0, 7)]],
    }


def test_edge_case_rows_round_trip_across_shards(corpus, tokenizer, monkeypatch):
    monkeypatch.setattr("airledger.llm.packing._SHARD_BYTES", 100_000)
    rows = [*make_edge_case_rows(), *((k, generate_text(k, 3 * k)) for k in range(60))]
    packed = pack_documents(corpus(rows), default_tokenizer(), end_id=7)
    sequences = {
        s.sequence_id: s for s in assemble_sequences(packed, pad_id=3).collect()
    }
    tokens = {key: np.frombuffer(s.ids, "<u4").tolist() for key, s in sequences.items()}
    assert all(
        tokens[k][s.n_tokens :] == [3] * (s.tier - s.n_tokens)
        for k, s in sequences.items()
    )
    assert Counter(
        (p.doc_id, p.start + k, tokens[p.sequence_id][p.offset + k])
        for p in packed.collect()
        for k in range(p.length)
    ) == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        )
    )
    reordered = pack_documents(
        corpus(rows[::-1]).coalesce(1), default_tokenizer(), end_id=7
    )
    assert to_sorted_tuples(reordered) == to_sorted_tuples(packed)


def test_empty_input_returns_no_pieces(corpus):
    assert pack_documents(corpus([]), default_tokenizer(), end_id=0).count() == 0


def test_query_packs_sample_with_low_padding_and_balanced_steps(
    spark, sample, tokenizer
):
    pieces = packed_pieces(spark, sample).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        doc_pieces = pieces_by_doc[doc_id]
        assert_contiguous(doc_pieces, "start")
        assert sum(p.length for p in doc_pieces) == doc_pieces[0].doc_tokens == len(ids)
        assert all(
            p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length])
            for p in doc_pieces
        )

    costs, capacity = defaultdict(list), 0
    for seq_pieces in group_pieces(pieces, "sequence_id", "offset").values():
        assert_contiguous(seq_pieces, "offset")
        costs[seq_pieces[0].step_id, seq_pieces[0].tier].append(
            sum(p.length**2 for p in seq_pieces)
        )
        capacity += seq_pieces[0].tier
    assert sum(p.length for p in pieces) > 0.995 * capacity
    assert len(costs) == len({p.step_id for p in pieces})
    assert max(map(len, costs.values())) == 8
    assert sum(map(sum, costs.values())) > 0.97 * sum(
        len(c) * max(c) for c in costs.values()
    )
