import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from statistics import fmean
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtcast.core.workspace import create_small_df
from courtcast.llm import queries, tokens
from courtcast.llm.packing import (
    assemble_sequences,
    pack_in_order,
    pack_pieces,
    plan_slots,
)
from courtcast.llm.tokens import tokenize_into_pieces
from tests.llm.samples import make_edge_case_rows, with_conflicting_columns
from tests.support.frames import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    settings,
    read_table_rows,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_fill_sizes(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time using best-fit decreasing and return the sorted fill sizes."""
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in fill_sizes if size + length <= capacity), default=0
        )
        if best_fit:
            fill_sizes.remove(best_fit)
        fill_sizes.append(best_fit + length)
    return sorted(fill_sizes)


def reference_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def get_contiguous_fill_sizes(placements) -> list[int]:
    """Assert that (sequence, offset, length) placements are contiguous and return the sorted fill sizes."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    return sorted(sum(length for _, length in pieces) for pieces in sequences.values())


def collect_fill_sizes(packed_df) -> list[int]:
    return get_contiguous_fill_sizes(
        packed_df.select("sequence_id", "offset", "length").collect()
    )


@trials(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 20)
        for sequence_index in range(slots.sequences)
        for slot_index in range(slots.each)
    ]
    assert get_contiguous_fill_sizes(placements) == reference_fill_sizes(lengths, 20)


def test_plan_size_is_bounded_regardless_of_piece_count():
    histogram = {length: 10**12 // length + length for length in range(1, 2049)}
    plan = list(plan_slots(histogram, 2048))
    assert sum(slots.sequences * slots.each for slots in plan) == sum(
        histogram.values()
    )
    assert len(plan) < 5 * 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(odd_documents, tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    assert_same_rows(
        tokenize_into_pieces(odd_documents, path, 64, 0),
        reference_pieces(make_edge_case_rows(), path, 64),
    )


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return tokens._Encoder(
        Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    )


# The garbled text is synthetic test data.
@trials(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aAséÉİΣ\u0301\xa0 \n.,'!1試😀", "<|endoftext|>"])
        ).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    with patch.object(tokens, "_CACHED_WORDS", 20):
        assert encoder._word_by_word(pa.array(texts)) == encoder._one_by_one(
            pa.array(texts)
        )


def test_assembled_sequences_contain_every_piece(odd_documents, tokenizer_dir):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            odd_documents, f"{tokenizer_dir}/word_bpe_49k.json", 500, 0
        ),
        500,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_duplicate_rows_and_skewed_lengths_get_distinct_slots(spark):
    rows = (
        [(n, 0, 1 + n * n % 50) for n in range(600)]
        + [(7, 0, 9)] * 200
        + [(None, None, 9)] * 100
    )
    pieces_df = with_conflicting_columns(create_small_df(spark, rows, PIECES_SCHEMA))
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        packed_df = pack_pieces(pieces_df, 50)
        repartitioned_packed_df = pack_pieces(pieces_df.repartition(5), 50)
    assert collect_fill_sizes(packed_df) == reference_fill_sizes(
        [row[2] for row in rows], 50
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), pieces_df)
    assert_same_rows(packed_df, repartitioned_packed_df)


def test_pack_in_order_approximately_preserves_order_without_extra_sequences(spark):
    rng = random.Random(1)
    rows = [(n, 0, rng.randint(1, 30)) for n in range(6000)]
    packed_rows = pack_in_order(
        with_conflicting_columns(create_small_df(spark, rows[::-1], PIECES_SCHEMA)),
        50,
        ["doc_id"],
    ).collect()
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert get_contiguous_fill_sizes(placements) == reference_fill_sizes(
        [row[2] for row in rows], 50
    )
    assert_same_rows([row[:3] for row in packed_rows], rows)
    assert (
        len({(row.sequence_id, row.position) for row in packed_rows})
        == max(placements)[0] + 1
    )
    assert (
        fmean(abs(row.position - row.doc_id / len(rows)) for row in packed_rows) < 0.02
    )


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 50"):
        pack_pieces(
            create_small_df(spark, [(1, 0, 5), (2, 0, length)], PIECES_SCHEMA), 50
        )


def test_empty_input_returns_no_pieces(no_documents, tokenizer_dir):
    assert queries.packing_layout(no_documents, tokenizer_dir).isEmpty()


def test_query_packs_all_tokens_and_matches_best_fit_decreasing(
    spark, medium_dir, tokenizer_dir
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    pieces = reference_pieces(rows, f"{tokenizer_dir}/word_bpe_49k.json", 2048)
    packed_df = queries.packed_documents(spark, medium_dir)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in pieces],
    )
    assert collect_fill_sizes(packed_df) == reference_fill_sizes(
        [piece[3] for piece in pieces], 2048
    )
