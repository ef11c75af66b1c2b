"""Shared text classifier utilities: bounded training samples, a sparse matrix, and single-pass corpus scoring."""

import ctypes
import functools
import platform
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.llm import ragged
from ludolens.llm.documents import select_keyed_texts, text_or_empty
from ludolens.llm.features import FeatureSet
from ludolens.llm.workers import Batches, map_batches, ship_library, split_text_batches
from ludolens.operators.core.reshape import create_small_dataframe
from ludolens.session import materialize, repartition_by_input_files

PREDICTION_THRESHOLD = 0.5

# Process the training sample in batches so that fitting uses little more memory than the sample itself.
_ROWS_PER_BATCH = 256
_FEATURE_RANGES = 16
_MODEL_SCHEMA = (
    "word_grams int, shape_grams int, stem_lengths array<int>, "
    "vocabulary array<bigint>, weights array<double>, bias double, scales array<double>"
)


@dataclass(frozen=True)
class Indicators:
    """A sparse binary matrix in CSR format, with column indices in ``columns`` and row offsets in ``bounds``."""

    columns: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def over(self, vocabulary: pd.Index) -> "Indicators":
        """Select the columns in ``vocabulary`` and reindex them by their position in it."""
        columns = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(self), _ROWS_PER_BATCH):
            offsets = self.bounds[start : start + _ROWS_PER_BATCH + 1]
            vocab_indices = vocabulary.get_indexer(
                self.columns[offsets[0] : offsets[-1]]
            )
            matched = np.flatnonzero(vocab_indices >= 0)
            columns.append(vocab_indices[matched].astype(np.int32))
            lengths.append(np.diff(np.searchsorted(matched, offsets - offsets[0])))
        return Indicators(
            np.concatenate(columns), ragged.lengths_to_offsets(np.concatenate(lengths))
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. ``vector`` has one value per column."""
        return np.bincount(self._rows, vector[self.columns], len(self))

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the column sums, weighted by ``row_weights``."""
        return np.bincount(self.columns, row_weights[self._rows], num_columns)

    @functools.cached_property
    def _rows(self) -> np.ndarray:
        return ragged.owners(self.bounds)


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier whose logit is ``bias`` plus the ``weights`` of a text's features in ``vocabulary``.

    If ``scales`` is set, each indicator is first multiplied by its scale and the vector is L2-normalized.
    """

    features: FeatureSet
    vocabulary: pd.Index
    weights: np.ndarray
    bias: float
    scales: np.ndarray | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of each text's logit. Texts with no in-vocabulary features score ``sigmoid(bias)``."""
        matrix = _build_indicator_matrix(self.features, texts).over(self.vocabulary)
        if self.scales is None:
            return sigmoid(self.bias + matrix.times(self.weights))
        norms = np.sqrt(1 + matrix.times(self.scales**2))
        return sigmoid(self.bias + matrix.times(self.weights * self.scales) / norms)

    def score_column(self, spark: SparkSession) -> Column:
        """Return a column that scores ``text``. The model is broadcast; training caps its vocabulary size."""
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = split_text_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            broadcast_model.value.scores(batch["text"])
                            for batch in batches
                        ),
                    ]
                )
            )

        return score(text_or_empty())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory so that later crawls can be scored consistently."""
        row = (
            *astuple(self.features),
            self.vocabulary.tolist(),
            self.weights,
            self.bias,
            self.scales,
        )
        create_small_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``. It reproduces the original scores exactly."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        features = FeatureSet(row.word_grams, row.shape_grams, tuple(row.stem_lengths))
        scales = None if row.scales is None else np.array(row.scales)
        return cls(
            features,
            pd.Index(row.vocabulary, dtype=np.uint32),
            np.array(row.weights),
            row.bias,
            scales,
        )


def score_documents(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and ``predicted`` label (1 if the score is at least 0.5).

    The score depends only on the full text. Null and empty texts are scored from the model's bias alone. Duplicate
    rows and rows with null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_by_input_files(docs.select("doc_id", "text"))
    scored = texts.select(
        "doc_id", model.score_column(docs.sparkSession).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= PREDICTION_THRESHOLD).cast("int")
    )


def filter_by_prediction(docs: DataFrame, model: LinearModel, label: int) -> DataFrame:
    """Return the rows for which ``score_documents`` predicts ``label``, with all columns and without a shuffle."""
    return repartition_by_input_files(docs).where(
        (model.score_column(docs.sparkSession) >= PREDICTION_THRESHOLD) == bool(label)
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping null ids, invalid labels and ids with conflicts."""
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    consistent_label = F.when(F.min("label") == F.max("label"), F.min("label"))
    return (
        valid_labels.groupBy("doc_id")
        .agg(consistent_label.alias("label"))
        .where(F.col("label").isNotNull())
    )


def sample_examples(
    docs: DataFrame, ids: DataFrame, features: FeatureSet, limit: int, seed: int
) -> Indicators:
    """Return the feature matrix for a hash-based sample of up to ``limit`` documents whose ``doc_id`` is in ``ids``.

    Sampling shuffles only ids. If several texts share an id, only one is used.
    """
    candidate_ids = docs.select("doc_id").join(ids, "doc_id", "left_semi").distinct()
    sampled_ids = materialize(
        candidate_ids.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(limit)
    )
    texts = select_keyed_texts(
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    ).select("document.doc_id", "text")

    def featurize(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            matrix = _build_indicator_matrix(features, batch["text"])
            rows = [
                row.tobytes() for row in np.split(matrix.columns, matrix.bounds[1:-1])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "row": pa.array(rows, pa.binary())}
            )

    featurized = (
        map_batches(texts, featurize, "doc_id long, row binary")
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"))
    )
    # Arrow can release a large buffer to the OS, whereas the C allocator retains it for the allocating thread.
    buffer, lengths = pa.BufferOutputStream(), []
    for _, row in featurized.orderBy("doc_id").toLocalIterator(prefetchPartitions=True):
        buffer.write(row)
        lengths.append(len(row) // np.dtype(np.uint32).itemsize)
    return Indicators(
        np.frombuffer(buffer.getvalue(), np.uint32), ragged.lengths_to_offsets(lengths)
    )


def release_freed_memory() -> None:
    """Release memory freed after training to the OS; otherwise the process would retain it through later jobs."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(ctypes.c_size_t(0))


def find_recurring_features(*matrices: Indicators) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that occur in more than one row, along with their document frequencies."""
    recurring = []
    range_size = 2**32 // _FEATURE_RANGES
    for low in range(0, 2**32, range_size):
        chunks = [
            matrix.columns[
                (matrix.columns >= low) & (matrix.columns <= low + range_size - 1)
            ]
            for matrix in matrices
        ]
        features, doc_freqs = np.unique(np.concatenate(chunks), return_counts=True)
        recurring.append((features[doc_freqs > 1], doc_freqs[doc_freqs > 1]))
    features, doc_freqs = zip(*recurring, strict=True)
    return np.concatenate(features), np.concatenate(doc_freqs)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _build_indicator_matrix(features: FeatureSet, texts: pa.Array) -> Indicators:
    rows, columns = features.indicators(texts)
    return Indicators(columns, np.searchsorted(rows, np.arange(len(texts) + 1)))
