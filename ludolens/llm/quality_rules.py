"""Quality rules: plain counts of each text, and how far it diverges from its language. Built-in functions only.

Prose in one language has a steady mix of character classes and of its commonest words. Keyword lists, markup,
shouting and tables of numbers do not. Both histograms of a document are compared with those of its language by
Jensen-Shannon distance. All of a document's figures are computed within its row, so no text is shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import is_true, bind_once, alias_columns
from ludolens.llm.documents import WORD_PATTERN, select_keyed_texts, split_words
from ludolens.operators.core.joins import broadcast_if_small
from ludolens.operators.core.ranking import collect_by_rank, top_k
from ludolens.operators.core.reshape import optional_struct
from ludolens.session import materialize, materialize_as_table, run_concurrently

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# A character counts in the first class that has it; all others, ``SYMBOLS`` among them, form one more class.
CHARACTER_CLASSES = {
    "small_or_caseless_letter": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": r"[\s\p{Z}]",
    "capital_letter": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "prose_punctuation": r"""[.,;:'"()?¿。、，\p{Pd}\p{Pi}\p{Pf}]""",
}
_NUM_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1
_TERM_PATTERN = r"[\p{L}\p{M}]+"


@dataclass(frozen=True)
class QualityThresholds:
    """When a document is dropped. Distances run from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.22
    # A histogram of n items diverges by chance, the more the smaller n is. So many times that is forgiven.
    chance_allowance: float = 1.5
    # The guards: histograms of fewer items are not judged, and a language with fewer terms is no reference.
    min_characters: int = 200
    min_terms: int = 30
    min_reference_terms: int = 1000


def build_language_profiles(docs: DataFrame, common_words: int = 20) -> DataFrame:
    """For each ``lang``, over all its documents: ``class_shares``, its ``common`` terms and ``term_counts``.

    A class's share is its median per thousand characters, so that junk does not pull the reference its way.
    Terms are runs of letters in lower case. ``term_counts`` ends with the count of all terms that are not common.
    Rows without a language are left out.
    """
    texts = select_keyed_texts(docs.filter(F.col("lang").isNotNull()), "lang")
    terms = (
        texts.select("lang", F.explode(_extract_terms()).alias("term"))
        .groupBy("lang", "term")
        .count()
    )
    # Rounding leaves a median at most a thousand and one values to keep.
    shares = (
        F.try_divide(1000.0 * F.col("classes")[index], _sum_counts(F.col("classes")))
        for index in range(_NUM_CHARACTER_CLASSES)
    )
    medians = F.array(*(F.median(F.rint(share)) for share in shares)).alias(
        "class_shares"
    )
    classes = _with_character_class_counts(texts).groupBy("lang").agg(medians)
    terms, classes = run_concurrently(
        docs.sparkSession, materialize_as_table, [terms, classes]
    )

    lists = alias_columns(
        common=collect_by_rank("term"), counts=collect_by_rank("count")
    )
    common = (
        top_k(terms, common_words, [F.desc("count"), "term"], per=["lang"])
        .groupBy("lang")
        .agg(*lists)
    )
    common = common.join(
        terms.groupBy("lang").agg(F.sum("count").alias("n_terms")), "lang"
    )
    term_counts = _append_remainder_count(F.col("counts"), F.col("n_terms")).alias(
        "term_counts"
    )
    return materialize(
        classes.join(common, "lang").select(
            "lang", "class_shares", "common", term_counts
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """For each row: ``doc_id``, its counts, ``base_failed``, ``kept`` and its two distances.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words in three-word windows that occur twice or more). ``base_failed``
    says that there are too few words or too many repeated ones. A document is ``kept`` unless it fails so, or its
    ``character_distance`` or ``word_distance`` from the reference for its ``lang`` is too large.

    A distance is null, and does not count against the document, if the text is too short for it or its language is
    null or has no sufficient reference. Null and empty texts have no words and fail. Long texts are read whole, and
    repeats and null ids each get their row. Other columns are ignored, and an empty table gives no rows.
    """
    sufficient = references.filter(
        _sum_counts(F.col("term_counts")) >= limits.min_reference_terms
    )
    sufficient = sufficient.withColumn("listed", F.array_join("common", ","))
    rows = _with_character_class_counts(
        select_keyed_texts(docs, "lang").join(
            broadcast_if_small(sufficient), "lang", "left"
        )
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    ranks = F.transform(
        _extract_terms(), lambda term: F.find_in_set(term, F.col("listed"))
    )
    rows = rows.withColumns(
        {"words": split_words("text"), "lines": lines, "ranks": ranks}
    )
    rows = rows.withColumns(
        {"keys": _build_window_keys(F.col("words")), "hits": F.array_remove("ranks", 0)}
    )
    rows = rows.withColumn(
        "windows", _find_candidate_windows(F.col("words"), F.col("keys"))
    )

    hits = F.col("hits")
    common_counts = F.transform(
        "common",
        lambda _, index: F.size(hits) - F.size(F.array_remove(hits, index + 1)),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("unclassed")
        - F.length(F.regexp_replace("unclassed", f"{SYMBOL_PATTERN}+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    histograms = {
        "terms": _append_remainder_count(common_counts, F.size("ranks")),
        "classes": F.col("classes"),
    }
    figures = optional_struct(
        **{name: count.cast("long") for name, count in counts.items()}, **histograms
    )
    # A generator stops a later filter from being pushed down, which would recompute whole arrays for each element.
    measured = rows.select(
        "document.doc_id", "class_shares", "term_counts", F.inline(F.array(figures))
    )
    comparisons = {
        "by_class": _compare_to_reference(
            F.col("classes"), F.col("class_shares"), limits.min_characters
        ),
        "by_term": _compare_to_reference(
            F.col("terms"), F.col("term_counts"), limits.min_terms
        ),
    }

    def too_far(comparison: str, limit: float) -> Column:
        allowed = limit**2 + limits.chance_allowance * F.col(f"{comparison}.chance")
        return is_true(F.col(f"{comparison}.divergence") > allowed)

    words = F.col("n_words")
    base_failed = (words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * words
    )
    diverges = too_far("by_class", limits.max_character_distance) | too_far(
        "by_term", limits.max_word_distance
    )
    distances = alias_columns(
        character_distance=F.sqrt("by_class.divergence"),
        word_distance=F.sqrt("by_term.divergence"),
    )
    verdicts = alias_columns(base_failed=base_failed, kept=~base_failed & ~diverges)
    return measured.withColumns(comparisons).select(
        "doc_id", *counts, *verdicts, *distances
    )


def jensen_shannon_divergence(counts: Column, reference: Column) -> Column:
    """The divergence in bits, from 0 to 1, between two histograms; its root is the distance."""

    def towards_mean(share: Column, other: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (share + other))).otherwise(
            0.0
        )

    terms = F.zip_with(
        _normalize_counts(counts),
        _normalize_counts(reference),
        lambda p, q: (towards_mean(p, q) + towards_mean(q, p)) / 2,
    )
    return F.abs(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))


def _compare_to_reference(counts: Column, reference: Column, least: int) -> Column:
    """The ``divergence``, and the one expected by ``chance`` of a sample so large; null for too small a sample."""
    items = _sum_counts(counts)
    chance = (F.size(counts) - 1) / (8 * math.log(2) * items)
    comparison = optional_struct(
        divergence=jensen_shannon_divergence(counts, reference), chance=chance
    )
    return F.when(items >= max(least, 1), comparison)


def _with_character_class_counts(texts: DataFrame) -> DataFrame:
    """Add the histogram ``classes`` and the ``unclassed`` rest, by cutting the classes out one after another.

    Plain spaces go first and without a pattern, which leaves one run of letters per phrase rather than per word.
    """
    texts = texts.withColumn("unclassed", F.replace("text", F.lit(" ")))
    texts = texts.withColumn("lengths", F.array(F.length("unclassed")))
    for members in CHARACTER_CLASSES.values():
        texts = texts.withColumn(
            "unclassed", F.regexp_replace("unclassed", f"{members}+", "")
        )
        texts = texts.withColumn(
            "lengths", F.array_append("lengths", F.length("unclassed"))
        )
    lengths = F.col("lengths")
    counts = {
        name: lengths[place] - lengths[place + 1]
        for place, name in enumerate(CHARACTER_CLASSES)
    }
    counts["space"] += F.length("text") - lengths[0]
    return texts.withColumn("classes", F.array(*counts.values(), lengths[len(counts)]))


def _extract_terms() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)


def _build_window_keys(words: Column) -> Column:
    """For each window one number, its hash in the upper half and its start in the lower, sorted.

    Plain numbers sort many times faster than texts, and leave only a few windows to be compared word for word.
    """
    count = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    shifted = (F.slice(words, word + 1, count) for word in range(REPEAT_WINDOW))
    hashes = reduce(
        lambda so_far, more: F.zip_with(so_far, more, lambda a, b: F.xxhash64(a, b)),
        shifted,
    )
    return F.sort_array(
        F.transform(
            hashes, lambda hashed, start: F.shiftleft(hashed, 32).bitwiseOR(start)
        )
    )


def _find_candidate_windows(words: Column, keys: Column) -> Column:
    """The ``words`` and ``start`` of each window whose hash another has too, sorted so that equals are neighbours."""

    def if_alike(key: Column, following: Column) -> Column:
        return F.when(
            F.shiftright(key, 32) == F.shiftright(following, 32),
            F.array(key, following),
        )

    def window(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return optional_struct(
            words=F.concat_ws(
                " ", *(words[start + word] for word in range(REPEAT_WINDOW))
            ),
            start=start,
        )

    pairs = F.array_compact(F.zip_with(keys, F.slice(keys, 2, F.size(keys)), if_alike))
    return F.sort_array(F.transform(F.array_distinct(F.flatten(pairs)), window))


def _count_repeated_words(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        return window["words"].isin(
            F.get(windows, index - 1)["words"], F.get(windows, index + 1)["words"]
        )

    starts = F.filter(windows, is_repeated)["start"]
    covered = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(covered))


def _sum_counts(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _normalize_counts(counts: Column) -> Column:
    def divide(total: Column) -> Column:
        return F.transform(counts, lambda count: F.try_divide(count, total))

    return F.aggregate(counts, F.lit(0.0), lambda total, count: total + count, divide)


def _append_remainder_count(counts: Column, total: Column) -> Column:
    return bind_once(
        counts.cast("array<bigint>"),
        lambda known: F.array_append(known, total - _sum_counts(known)),
    )
