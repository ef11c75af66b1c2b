"""Corpus jobs, each applying one operator with its production settings to a full table in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and ``pages``
(page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.llm.exact_dedup import find_exact_duplicates
from ludolens.llm.line_dedup import remove_repeated_passages
from ludolens.llm.linear_models import (
    LinearModel,
    get_consistent_labels,
    score_documents,
)
from ludolens.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from ludolens.llm.packing import chunk_documents, pack_pieces
from ludolens.llm.quality_classifier import MAX_EXAMPLES, train_quality_classifier
from ludolens.llm.quality_rules import (
    QualityThresholds,
    evaluate_quality,
    build_language_profiles,
)
from ludolens.llm.simhash import find_near_duplicates
from ludolens.llm.token_counts import count_tokens
from ludolens.llm.tokenization import resolve_tokenizer_path
from ludolens.llm.toxicity import MAX_TOXIC, MAX_UNLABELLED, train_toxicity_classifier
from ludolens.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ludolens.operators.core.reshape import create_small_dataframe
from ludolens.session import materialize

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 0
# The number of folds and the index of the fold held out from training.
QUALITY_HOLD_OUT = (3, 1)
TOXICITY_HOLD_OUT = (5, 0)


def filter_urls(
    spark: SparkSession, data_dir: str, rules: tuple = URL_RULES, default: str = ALLOW
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules_df = create_small_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return apply_url_rules(read("pages", spark, data_dir), rules_df, default)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = chunk_documents(
        read("documents", spark, data_dir),
        resolve_tokenizer_path(tokenizer),
        capacity,
        END_ID,
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunk_metadata, capacity)


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the token limit."""
    counts = count_tokens(
        read("documents", spark, data_dir), resolve_tokenizer_path(tokenizer)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def mark_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    return find_exact_duplicates(read("documents", spark, data_dir)).drop("document")


def mark_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component, identified by its smallest id."""
    components = find_near_duplicates(
        read("documents", spark, data_dir), shingle_words, max_distance
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return components.select(
        "doc_id", fingerprint_hex, "component_id", "component_size", "kept"
    )


def apply_quality_rules(
    spark: SparkSession, data_dir: str, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate each document's text statistics and its distance from the corpus profile for its language."""
    docs = read("documents", spark, data_dir)
    return evaluate_quality(docs, build_language_profiles(docs), limits)


def remove_repeated_lines(
    spark: SparkSession, data_dir: str, window_lines: int = 3
) -> DataFrame:
    """Remove from each document any runs of lines that occur earlier in the corpus."""
    return remove_repeated_passages(
        read("documents", spark, data_dir).select("doc_id", "text"), window_lines
    )


def score_quality(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's quality using a model trained with one of three folds held out."""
    docs = read("documents", spark, data_dir)
    model = quality_model(docs, read("labels", spark, data_dir), max_examples)
    return _scores(docs, model, QUALITY_HOLD_OUT)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weight_cycle: tuple = SOURCE_WEIGHT_CYCLE,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return each document's sampled word count and shard assignments, along with its source's target."""
    docs = read("documents", spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, weight_cycle), settings).usage()


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
) -> DataFrame:
    """Score each document's toxicity, holding out both the texts and labels of one of five folds from training.

    Non-toxic labels are used only to estimate the class prior.
    """
    docs = read("documents", spark, data_dir)
    is_training = ~_is_holdout_fold(TOXICITY_HOLD_OUT)
    labels = (
        read("labels", spark, data_dir)
        .filter(is_training)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    labels = materialize(get_consistent_labels(labels))
    num_toxic, num_labelled = labels.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    prior = (num_toxic + 0.5) / (num_labelled + 1)
    positives = labels.filter("label = 1")
    model = train_toxicity_classifier(
        docs.filter(is_training), positives, prior, max_toxic, max_unlabelled
    )
    return _scores(docs, model, TOXICITY_HOLD_OUT)


def quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LinearModel:
    """Train the quality classifier on the ``quality`` labels outside the holdout fold."""
    train_labels = labels.filter(~_is_holdout_fold(QUALITY_HOLD_OUT)).select(
        "doc_id", F.col("quality").alias("label")
    )
    return train_quality_classifier(docs, train_labels, max_examples)


def read(table: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_holdout_fold(holdout: tuple[int, int]) -> Column:
    num_folds, holdout_fold = holdout
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        holdout_fold
    )


def _scores(docs: DataFrame, model: LinearModel, holdout: tuple[int, int]) -> DataFrame:
    return score_documents(docs, model).select(
        "doc_id", _is_holdout_fold(holdout).alias("held_out"), "score", "predicted"
    )
