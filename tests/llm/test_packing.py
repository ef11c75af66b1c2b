"""Tests for the cutting-stock solver and sequence packing round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludolens.llm import jobs
from ludolens.llm.cutting_stock import plan_patterns, solve_relaxation
from ludolens.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from ludolens.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import create_dataframe, read_stored_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_validated_sequence_lengths(pieces, capacity):
    """Return sequence lengths, asserting consecutive sequence IDs and no gaps, overlaps or capacity overflows."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11), max_size=25
    )
)
def test_patterns_assign_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern, num_sequences in plan_patterns(histogram, 40):
        assert (
            num_sequences > 0 and sum(length * count for length, count in pattern) <= 40
        )
        assigned_counts.update(
            {length: count * num_sequences for length, count in pattern}
        )
    assert assigned_counts == histogram


def test_finds_optimum_when_first_fit_decreasing_is_suboptimal():
    plan = plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert plan == [(((51, 1), (26, 1), (23, 1)), 6000), (((27, 2), (23, 2)), 3000)]


def test_lp_relaxation_reaches_known_optimum():
    demand = np.array([211, 395, 610, 97]) * 100
    basis, pattern_counts = solve_relaxation(np.array([14, 31, 36, 45]), demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        45_225
    ) and pattern_counts @ basis == pytest.approx(demand)


def test_padding_stays_low_for_hard_to_pack_lengths():
    rng = random.Random(1)
    histogram = {length: rng.randint(1, 10**6) for length in range(50, 150)}
    num_tokens = sum(length * count for length, count in histogram.items())
    assert (
        256 * sum(num_sequences for _, num_sequences in plan_patterns(histogram, 256))
        < 1.001 * num_tokens
    )


def test_edge_case_rows_round_trip_through_packing(
    spark, like_a_cluster, tokenizer_file, ids_of
):
    packed = pack_pieces(
        chunk_documents(
            with_conflicting_columns(documents(spark, make_edge_case_rows())),
            tokenizer_file,
            64,
            end_id=7,
        ),
        64,
    )
    get_validated_sequence_lengths(packed.collect(), 64)
    actual = Counter()
    for sequence in assemble_sequences(packed, 64, pad_id=300).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [300] * (64 - sequence.n_tokens)
        actual.update(
            (p.doc_id, p.start, *ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        )
    expected = [(doc_id, [*ids_of(text), 7]) for doc_id, text in make_edge_case_rows()]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in expected
        for start in range(0, len(ids), 64)
    )


def test_handles_skewed_lengths_and_conflicting_columns(spark, like_a_cluster):
    length = F.when(F.col("id") % 2 == 0, 3).otherwise(F.col("id") % 10 + 1)
    pieces = with_conflicting_columns(spark.range(3000)).withColumn("length", length)
    packed = pack_pieces(pieces, 10)
    get_validated_sequence_lengths(packed.collect(), 10)
    assert count_row_occurrences(
        packed.drop("sequence_id", "offset")
    ) == count_row_occurrences(pieces.drop("sequence_id", "offset"))
    assert count_row_occurrences(packed) == count_row_occurrences(
        pack_pieces(pieces.repartition(5), 10)
    )


def test_sequence_order_interleaves_patterns_and_separates_duplicates(spark):
    rows = [(doc_id, 10) for doc_id in range(250)] * 2 + [
        (doc_id, 5) for doc_id in range(1000, 2000)
    ]
    packed = pack_pieces(create_dataframe(spark, "doc_id long, length long", rows), 10)
    full_pieces = sorted(
        count_row_occurrences(packed.filter("length = 10"), "doc_id", "sequence_id")
    )
    bucket_counts = Counter(sequence_id // 100 for _, sequence_id in full_pieces)
    assert len(bucket_counts) == 10 and all(
        45 <= count <= 55 for count in bucket_counts.values()
    )
    assert all(
        second - first > 300
        for (_, first), (_, second) in zip(
            full_pieces[::2], full_pieces[1::2], strict=True
        )
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_dataframe(spark, "length int", [(length,)]), 10)


def test_empty_input(spark, tokenizer_file):
    packed = pack_pieces(
        chunk_documents(documents(spark, []), tokenizer_file, 64, end_id=0), 64
    )
    assert assemble_sequences(packed, 64, pad_id=0).count() == 0


def test_job_matches_reference_tokenizer_and_packs_efficiently(
    spark, sample_dir, ids_of
):
    tokens_by_doc = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 0], "<u4")
        for row in read_stored_rows(sample_dir, "documents")
    }
    pieces = jobs.pack_documents(spark, sample_dir).collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (
            doc_id,
            start,
            len(token_ids[start : start + 1024]),
            zlib.crc32(token_ids[start : start + 1024]),
            len(token_ids),
        )
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids), 1024)
    )
    assert np.mean(get_validated_sequence_lengths(pieces, 1024)) > 0.98 * 1024
