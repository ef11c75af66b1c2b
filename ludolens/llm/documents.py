"""Text handling, word splitting and document keys shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, alias_columns, fill_null
from ludolens.operators.core.joins import broadcast_if_small
from ludolens.operators.core.ranking import top_k
from ludolens.operators.core.reshape import optional_struct
from ludolens.session import materialize_as_table, repartition_by_input_files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return fill_null("text", "")


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or shared ids. The struct makes joins null-safe."""
    return optional_struct(
        doc_id=F.col("doc_id").cast("bigint"), text_hash=F.xxhash64(text_or_empty())
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select the ``document`` key, non-null ``text`` and ``extra_cols``, partitioned to use all cores."""
    return repartition_by_input_files(
        docs.select(
            *alias_columns(document=document_key(), text=text_or_empty()), *extra_cols
        )
    )


def select_keyed_rows(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select the ``document`` key and nest the input in a ``row`` struct to avoid column name collisions."""
    return docs.select(
        *alias_columns(document=document_key(), row=F.struct("*")), *extra_cols
    )


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept`` in ``decisions_df``, which must have a ``document`` per input row.

    Only dropped or duplicated keys are joined, so the texts are not shuffled as long as those keys can be broadcast.
    """
    summary_df = decisions_df.groupBy("document").agg(
        *alias_columns(kept=F.bool_or("kept"), rows=F.count("*"))
    )
    affected_df = materialize_as_table(
        summary_df.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed_df = select_keyed_rows(docs)
    result_df = keyed_df.join(
        broadcast_if_small(affected_df.select("document")), "document", "left_anti"
    )
    duplicate_keys_df = affected_df.filter("kept").select("document")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df), "document", "left_semi"
        )
        result_df = result_df.unionByName(
            top_k(duplicates_df, 1, [F.to_json("row")], per=["document"]).drop("place")
        )
    return result_df.select("row.*")
