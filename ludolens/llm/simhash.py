"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints that differ in few bits."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns
from ludolens.llm.documents import (
    DOCUMENT_KEY_TYPE,
    filter_kept_documents,
    select_keyed_texts,
)
from ludolens.llm.popcount_grid import (
    GROUPS_PER_GRID,
    find_fingerprint_components,
    find_spanning_edges,
)
from ludolens.llm.workers import Batches, map_batches, split_text_batches
from ludolens.operators.core.joins import lookup_join
from ludolens.session import materialize, materialize_as_table

SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        itertools.islice(words, start, None)
        for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    groups_per_grid: int = GROUPS_PER_GRID,
) -> DataFrame:
    """Return ``document``, ``doc_id``, ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked into connected components. A component's id is
    its smallest ``doc_id``, and that document is ``kept``. Null ids sort last, and the text hash breaks ties.
    Null and blank texts have fingerprint 0 and are linked like any other. Long texts are not truncated, and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    ``groups_per_grid`` affects only performance, never the result.
    """
    doc_fingerprints = materialize_as_table(_compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    vertices = materialize_as_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            *alias_columns(first=F.min(sort_key), rows=F.count("*"))
        )
    )

    edges = find_spanning_edges(
        vertices.select("fingerprint"), max_distance, groups_per_grid
    )
    vertices = vertices.join(find_fingerprint_components(edges), "fingerprint", "left")
    vertices = materialize(
        vertices.withColumn("component", F.coalesce("component", "fingerprint"))
    )

    aggregations = alias_columns(
        leader=F.min("first")["document"],
        component_size=F.sum("rows"),
        points=F.count("*"),
    )
    components = materialize(vertices.groupBy("component").agg(*aggregations))
    labels = materialize(
        lookup_join(vertices, components, ["component"], uses="points").drop(
            "component", "first"
        )
    )
    result_columns = alias_columns(
        component_id=F.col("leader.doc_id"), kept=F.col("document") == F.col("leader")
    )
    labelled_docs = lookup_join(doc_fingerprints, labels, ["fingerprint"], uses="rows")
    return labelled_docs.select(
        "document", "document.doc_id", "fingerprint", "component_size", *result_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    groups_per_grid: int = GROUPS_PER_GRID,
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance, groups_per_grid)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return map_batches(
        select_keyed_texts(docs),
        fingerprint_batches,
        f"document {DOCUMENT_KEY_TYPE}, fingerprint long",
    )
