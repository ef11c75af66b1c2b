"""Removing repeated passages, found as windows of consecutive lines. Built-in functions only.

Only hashes and line numbers are shuffled to find the repeats. The texts meet the result in one join at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns, fill_null
from ludolens.llm.documents import WORD_PATTERN, select_keyed_rows, select_keyed_texts
from ludolens.operators.core.joins import broadcast_if_small, lookup_join
from ludolens.operators.core.reshape import optional_struct
from ludolens.session import materialize, materialize_as_table


def remove_repeated_passages(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Every row, with the lines of its ``repeated_spans`` taken out of its ``text``.

    Adds ``n_lines`` (before), ``n_removed_lines`` and ``removed_spans``, replacing columns with those names; all
    other columns stay as they are. A text that loses all lines becomes empty. Null texts stay null, and texts
    shorter than a window stay whole. Long texts are searched whole. Repeats of a row count as one document and
    come out alike. An empty table gives no rows.
    """
    found = broadcast_if_small(materialize(find_repeated_spans(docs, window_lines)))
    spans, lines = F.col("spans"), F.col("lines")
    rows = select_keyed_rows(docs).join(found, "document", "left")
    rows = rows.select(
        "row",
        *alias_columns(
            spans=F.coalesce(spans, F.array()),
            lines=F.split(fill_null("row.text", ""), "\n"),
        )
    )

    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], F.size(lines))
    kept = F.flatten(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
    )
    removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    rewritten = (
        F.col("row")
        .withField(
            "text",
            F.when(F.size(spans) > 0, F.array_join(kept, "\n")).otherwise(
                F.col("row.text")
            ),
        )
        .withField("n_lines", F.size(lines).cast("long"))
        .withField("n_removed_lines", removed)
        .withField("removed_spans", spans)
    )
    return rows.select(rewritten.alias("row")).select("row.*")


def find_repeated_spans(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Each ``document`` with a repeat, and its ``spans`` of lines: from ``start``, counted from 0, up to ``end``.

    Lines end at a line feed and are compared exactly. A window that has a word is a repeat if the same lines
    stand earlier in its document or in one with a smaller id; a null id is the smallest, and between texts with one
    id their hash decides. Windows that overlap or touch are merged.
    """
    windows = materialize_as_table(_hash_line_windows(docs, window_lines))
    place = F.struct("document", "start")
    # Most windows are unique. Counting first spares them the far dearer search for the first occurrence.
    counts = materialize(windows.groupBy("window").count().filter("count > 1"))
    repeated = materialize(lookup_join(windows, counts, ["window"], uses="count"))
    firsts = materialize(
        repeated.groupBy("window").agg(
            *alias_columns(first=F.min(place), count=F.count("*"))
        )
    )
    later = lookup_join(repeated, firsts, ["window"], uses="count").filter(
        place != F.col("first")
    )
    starts = later.groupBy("document").agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    return starts.select(
        "document", _merge_windows(F.col("starts"), window_lines).alias("spans")
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """``document``, ``start`` and a 128-bit hash ``window``, since 64 bits would collide among a trillion windows."""
    lines = select_keyed_texts(docs).select(
        "document", F.split("text", "\n").alias("lines")
    )
    last_start = F.size("lines") - window_lines
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    content = F.concat_ws(
        "\n", *(F.col("lines")[F.col("start") + line] for line in range(window_lines))
    )
    windows = lines.withColumn("start", F.explode(starts)).filter(
        content.rlike(WORD_PATTERN)
    )
    window = optional_struct(
        high=F.xxhash64(content), low=F.xxhash64(F.lit(1), content)
    )
    return windows.select("document", "start", window.alias("window"))


def _merge_windows(starts: Column, window_lines: int) -> Column:
    """The union of the windows at these sorted starts."""
    opening = F.filter(
        starts,
        lambda start, index: fill_null(
            start - F.get(starts, index - 1) > window_lines, True
        ),
    )
    closing = F.filter(
        starts,
        lambda start, index: fill_null(
            F.get(starts, index + 1) - start > window_lines, True
        ),
    )
    return F.zip_with(
        opening,
        closing,
        lambda first, last: optional_struct(start=first, end=last + window_lines),
    )
