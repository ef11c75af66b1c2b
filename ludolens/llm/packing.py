"""Pack tokenized documents into training sequences with little padding.

``chunk_documents`` splits documents into chunks, ``pack_pieces`` assigns the chunks to sequences, and
``assemble_sequences`` concatenates their token ids. A document is split only if it exceeds the sequence length.
Token ids are stored as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

import math
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns
from ludolens.llm import ragged
from ludolens.llm.cutting_stock import plan_patterns
from ludolens.llm.documents import select_keyed_texts
from ludolens.llm.tokenization import RunCache, load_tokenizer
from ludolens.llm.workers import Batches, map_batches, split_text_batches
from ludolens.operators.core.reshape import create_small_dataframe
from ludolens.session import materialize_as_table, get_shuffle_partitions

TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICES_PER_PARTITION = 4
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, its ``start`` offset in the document, its ``length``, the document's ``doc_tokens``
    and its token ``ids``. Null or empty text yields only the end id, long text yields multiple chunks, and duplicate
    rows are chunked independently. Null ids are preserved, other columns are ignored, and empty input yields no rows.
    """
    load_tokenizer(tokenizer_file)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        tokenizer = load_tokenizer(tokenizer_file)
        encode = RunCache(tokenizer.ids, pa.uint32())
        for batch in split_text_batches(batches):
            text_ids, token_offsets = encode(tokenizer.marked(batch["text"]))
            ids = np.insert(text_ids.to_numpy(), token_offsets[1:], end_id).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            doc_lengths = np.diff(token_offsets) + 1
            chunk_offsets = ragged.lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = ragged.owners(chunk_offsets)
            starts = ragged.local_indices(chunk_offsets) * capacity
            chunk_lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            byte_offsets = (
                ragged.lengths_to_offsets(chunk_lengths) * TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            id_bytes = pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )
            columns = {
                "start": starts,
                "length": chunk_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": id_bytes,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_indices), **columns}
            )

    texts = select_keyed_texts(docs).select("document.doc_id", "text")
    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous from 0) and an ``offset`` within that sequence.

    Packing patterns are planned from the ``length`` histogram. Chunks are then ranked within each length, and the
    n-th chunk fills the n-th slot of that length. Ties are broken by row hash for determinism. Sequence ids are
    interleaved so that any id range contains each pattern roughly in proportion and duplicate chunks are far apart.

    Existing ``sequence_id`` and ``offset`` columns are overwritten. A length that is null or not between 1 and
    ``capacity`` raises an error.
    """
    spark = chunks.sparkSession
    input_df = chunks.drop("sequence_id", "offset")
    materialized = materialize_as_table(
        input_df.select(
            *alias_columns(
                length=F.col("length").cast("long"),
                lot=F.xxhash64("*"),
                row=F.struct("*"),
            )
        )
    )
    histogram = dict(
        materialized.groupBy(
            F.least(F.coalesce("length", F.lit(0)), F.lit(capacity + 1))
        )
        .count()
        .collect()
    )
    slots, num_sequences = _plan_sequence_slots(spark, histogram, capacity)
    slot_index = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_within_length(materialized, histogram)
        .join(F.broadcast(slots), "length")
        .filter(slot_index.between(0, F.col("slots") - 1))
    )
    return assigned.select(
        "row.*",
        _interleave_index(
            F.col("first_sequence") + slot_index % F.col("uses"), num_sequences
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + F.expr("(rank - first_rank) DIV uses") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build one row per ``sequence_id`` with ``ids`` padded to ``capacity``, ``n_tokens`` and ``pieces`` metadata."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        *alias_columns(parts=sorted_chunks, n_tokens=F.sum("length"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids,
        F.lit(capacity * TOKEN_ID_DTYPE.itemsize),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    chunk_metadata = F.transform("parts", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), "n_tokens", chunk_metadata.alias("pieces")
    )


def _plan_sequence_slots(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> tuple[DataFrame, int]:
    """Return a mapping of ranks to sequences and offsets for each pattern and length, and the sequence count."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, repetitions in plan_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    count * repetitions,
                    repetitions,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * repetitions
            offset += count * length
        first_sequence += repetitions
    schema = "length long, first_rank long, slots long, uses long, first_sequence long, first_offset long"
    return create_small_dataframe(spark, rows, schema), first_sequence


def _interleave_index(index: Column, count: int) -> Column:
    """Permute the indices below ``count`` so that consecutive indices are spread evenly over the whole range."""
    stride = round(count * _GOLDEN_SECTION)
    while math.gcd(stride, count) != 1:
        stride += 1
    return (index.cast("decimal(18, 0)") * stride % max(count, 1)).cast("long")


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each chunk's zero-based ``rank`` among chunks of the same length.

    Frequent lengths are salted into several slices, and each slice's ranks are offset by the preceding slices' row
    counts. The number of slices is at most the number of distinct lengths plus a few per shuffle partition.
    """
    spark = chunks.sparkSession
    rows_per_slice = sum(histogram.values()) / (
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    slice_counts = [
        (length, math.ceil(count / rows_per_slice))
        for length, count in histogram.items()
    ]
    salted = chunks.join(
        F.broadcast(
            create_small_dataframe(spark, slice_counts, "length long, slices long")
        ),
        "length",
    )
    salted = salted.select(
        "length", "lot", "row", F.pmod("lot", "slices").alias("slice")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .select("length", "slice", preceding_count.alias("earlier"))
    )
    numbered = salted.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("lot")),
    )
    ranked = numbered.join(F.broadcast(slice_offsets), ["length", "slice"])
    return ranked.select(
        "length", "row", (F.col("earlier") + F.col("number") - 1).alias("rank")
    )
