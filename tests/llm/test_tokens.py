"""Compare run-based tokenization and token counts with the reference library's full-text encoding."""

import functools
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ludolens.llm import jobs
from ludolens.llm.packing import chunk_documents
from ludolens.llm.token_counts import count_tokens
from ludolens.llm.tokenization import (
    RunCache,
    RunTokenizer,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_stored_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
FRAGMENTS = [
    *"aZéÉß×÷Σİ17.,'!-_<|>",
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301日🙂",
    " ",
    "  ",
    ".\n",
    "'s",
    "'ll",
]
FRAGMENTS += [
    "word",
    " the",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<s>",
    "▁",
]


@functools.cache
def library(name):
    path = resolve_tokenizer_path(name)
    return (
        SentencePieceProcessor(model_file=path)
        if name == PIECE_BPE
        else Tokenizer.from_file(path)
    )


def encode_full_text(name, text):
    if name == PIECE_BPE:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_run_tokenization_matches_full_text_encoding(name, texts):
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    encode = RunCache(tokenizer.ids, pa.uint32(), capacity=8)
    for batch in (texts, texts[::-1]):
        ids, offsets = encode(tokenizer.marked(pa.array(["before", *batch])[1:]))
        assert list(np.diff(offsets)) == [
            len(encode_full_text(name, text)) for text in batch
        ]
        assert ids.to_pylist() == [
            token for text in batch for token in encode_full_text(name, text)
        ]


def test_rejects_tokenizer_with_add_prefix_space(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "marking.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        RunTokenizer(str(tmp_path / "marking.json"))


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [(WORD_BPE, 0), (WORD_BPE, 5000), (BYTE_BPE, 2**20), (PIECE_BPE, 5000)],
)
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, like_a_cluster, name, broadcast_bytes
):
    rows = [*make_edge_case_rows(), (12, "a<|endoftext|> <|startoftext|>b")]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        broadcast_bytes,
    )
    assert count_row_occurrences(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(encode_full_text(name, text)))
        for doc_id, text in rows
    )


def test_chunk_documents_supports_sentencepiece_model(spark):
    chunks_df = chunk_documents(
        documents(spark, make_edge_case_rows()),
        resolve_tokenizer_path(PIECE_BPE),
        capacity=10**6,
        end_id=2,
    )
    expected = [
        (doc_id, np.array([*encode_full_text(PIECE_BPE, text), 2], "<u4").tobytes())
        for doc_id, text in make_edge_case_rows()
    ]
    assert count_row_occurrences(chunks_df, "doc_id", "ids") == Counter(expected)


def test_count_tokens_handles_empty_input_and_null_text(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(WORD_BPE)).count()
        == 0
    )
    assert list(
        count_row_occurrences(
            count_tokens(
                documents(spark, [(1, None)]), resolve_tokenizer_path(WORD_BPE)
            )
        )
    ) == [(1, 0, 0)]


def test_token_count_job_matches_reference_tokenizer(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    token_counts = {
        doc_id: len(encode_full_text(WORD_BPE, text)) for doc_id, text in texts.items()
    }
    expected = Counter(
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in token_counts.items()
    )
    assert (
        count_row_occurrences(jobs.count_document_tokens(spark, sample_dir)) == expected
    )
