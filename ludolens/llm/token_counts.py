"""Count tokens without materializing token ids.

A text's tokens are the subwords of its pre-tokens. Subwords are therefore counted once per distinct pre-token in
the corpus, joined to each document's pre-token frequencies, and summed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns, fill_null
from ludolens.llm import ragged
from ludolens.llm.documents import select_keyed_texts
from ludolens.llm.tokenization import RunCache, load_tokenizer
from ludolens.llm.workers import Batches, map_batches, split_text_batches
from ludolens.operators.core.joins import BROADCAST_BYTES, ROW_OVERHEAD_BYTES
from ludolens.session import materialize_as_table

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS and EOS tokens) for each input row.

    Null and empty texts count as 0, long texts are not truncated, and duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input returns no rows.

    The most frequent pre-tokens, up to ``broadcast_bytes``, use a broadcast join. They cover all hot keys and most
    rows, so only the long tail is shuffled. The frequencies are computed twice rather than persisted, because they
    are larger than the texts.
    """
    load_tokenizer(tokenizer_file)
    frequencies = count_pre_tokens(docs, tokenizer_file)
    distinct_pre_tokens = (
        frequencies.filter(F.col("pre_token").isNotNull())
        .groupBy("pre_token")
        .agg(F.count("*").alias("uses"))
    )
    vocabulary = materialize_as_table(
        _with_subword_counts(distinct_pre_tokens, tokenizer_file)
    )

    token_count = F.col("frequency") * F.col("pieces")
    unmatched_pre_token = F.when(F.col("pieces").isNull(), F.col("pre_token")).alias(
        "pre_token"
    )
    partial_counts = (
        frequencies.join(
            F.broadcast(_select_frequent_pre_tokens(vocabulary, broadcast_bytes)),
            "pre_token",
            "left",
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS, unmatched_pre_token)
        .agg(
            *alias_columns(
                known=F.sum(token_count),
                frequency=F.sum("frequency"),
                size=F.max("n_bytes"),
                rows=F.count("n_bytes"),
            )
        )
    )
    # Every document has one row with a null pre-token, which never matches. Salt those rows to avoid join skew.
    salt = F.when(
        F.col("pre_token").isNull(), F.hash(*_DOCUMENT_KEY_COLUMNS)
    ).otherwise(0)
    subword_counts = vocabulary.select(F.col("pre_token").alias("entry"), "pieces")
    join_condition = F.struct(F.col("pre_token").alias("entry"), salt) == F.struct(
        "entry", F.lit(0)
    )
    totals = (
        partial_counts.join(subword_counts, join_condition, "left")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            *alias_columns(
                tokens=fill_null(F.sum(F.coalesce("known", token_count)), 0),
                n_bytes=F.max("size"),
                rows=F.sum("rows"),
            )
        )
    )
    exploded_totals = totals.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return exploded_totals.select(
        "doc_id", "n_bytes", F.expr("tokens DIV rows").alias("n_tokens")
    )


def count_pre_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """For each input row, emit a header row with ``n_bytes`` and one ``frequency`` row per distinct ``pre_token``."""

    def compute_frequencies(batches: Batches) -> Batches:
        tokenizer = load_tokenizer(tokenizer_file)
        pre_tokenize = RunCache(tokenizer.pre_tokens, pa.string())
        for batch in split_text_batches(batches):
            doc_keys = batch.select(_DOCUMENT_KEY_COLUMNS)
            byte_lengths = np.diff(ragged.utf8_bytes(batch["text"])[1])
            header_columns = [
                pa.array(byte_lengths),
                pa.nulls(len(batch), pa.string()),
                pa.nulls(len(batch), pa.int64()),
            ]
            yield pa.record_batch(
                [*doc_keys.columns, *header_columns], names=column_names
            )

            pre_tokens, offsets = pre_tokenize(tokenizer.marked(batch["text"]))
            encoded = pre_tokens.dictionary_encode()
            row_indices, codes, counts = ragged.count_pairs(
                ragged.owners(offsets), encoded.indices.to_numpy()
            )
            frequency_columns = [
                pa.nulls(len(row_indices), pa.int64()),
                encoded.dictionary.take(codes),
                pa.array(counts),
            ]
            yield pa.record_batch(
                [*doc_keys.take(row_indices).columns, *frequency_columns],
                names=column_names,
            )

    column_names = [*_DOCUMENT_KEY_COLUMNS, "n_bytes", "pre_token", "frequency"]
    schema = (
        "doc_id long, text_hash long, n_bytes long, pre_token string, frequency long"
    )
    return map_batches(
        select_keyed_texts(docs).select("document.*", "text"),
        compute_frequencies,
        schema,
    )


def _with_subword_counts(
    distinct_pre_tokens: DataFrame, tokenizer_file: str
) -> DataFrame:
    def count_subwords(batches: Batches) -> Batches:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            subword_counts = [
                tokenizer.piece_count(pre_token)
                for pre_token in batch["pre_token"].to_numpy(zero_copy_only=False)
            ]
            yield batch.append_column("pieces", pa.array(subword_counts, pa.int32()))

    return map_batches(
        distinct_pre_tokens, count_subwords, "pre_token string, uses long, pieces int"
    )


def _select_frequent_pre_tokens(vocabulary: DataFrame, max_bytes: int) -> DataFrame:
    """Select the most frequent pre-tokens that together fit in ``max_bytes``, using at most 256 histogram buckets."""
    bucket = F.floor(4 * F.log2("uses"))
    size_bytes = F.sum(F.octet_length("pre_token") + ROW_OVERHEAD_BYTES)
    bucket_sizes = vocabulary.groupBy(bucket.alias("tier")).agg(
        size_bytes.alias("size")
    )
    cumulative_sizes = bucket_sizes.withColumn(
        "filled", F.sum("size").over(Window.orderBy(F.desc("tier")))
    )
    min_bucket = (
        cumulative_sizes.filter(F.col("filled") <= max_bytes)
        .agg(F.min("tier"))
        .scalar()
    )
    return vocabulary.filter(bucket >= min_bucket).select("pre_token", "pieces")
