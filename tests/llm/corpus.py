"""Small test corpora. All text is synthetic, including the low-quality and toxic samples."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)
SYLLABLES = "ba ke li mo nu ra se ti vo wu zan der fin gol hur".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document row rows kept count key value size words lines spans start length offset lot part bucket place "
    "fingerprint component score label shard position text_hash n_words target sequence_id"
).split() + ["a.b"]
DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words and English stop words, a few sentences per line."""
    rng, sentences = random.Random(seed), []
    for start in range(0, words, 10):
        sentence = [
            (
                rng.choice(COMMON_WORDS)
                if rng.random() < 0.4
                else "".join(rng.choices(SYLLABLES, k=3))
            )
            for _ in range(min(10, words - start))
        ]
        sentences.append(" ".join(sentence).capitalize() + rng.choice([". ", ".\n"]))
    return "".join(sentences).rstrip()


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, a keyword list, symbol noise or repeated words, depending on the seed."""
    words = prose(seed, 200).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in words[:8] for _ in range(20)),
    ][seed % 4]


def make_edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows covering nulls, blanks, duplicate rows and IDs, non-Latin scripts and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, prose(5)),
        (5, prose(5)),
        (6, prose(6)),
        (6, prose(7)),
        (None, prose(8)),
        (None, None),
        (
            -9,
            "ÉCOLE Ärger İstanbul ΟΔΟΣ e\u0301 no\u00a0break\u2003wide 日本語のテキスト 🙂🙂 \x00 x\x1fy",
        ),
        (2**62, prose(10, 40_000)),
        (11, "x" * 5000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return create_dataframe(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def write_corpus(
    data_dir: Path, docs: list[tuple], labels: list[tuple] = (), pages: list[tuple] = ()
) -> str:
    """Write the input tables of the corpus jobs."""
    tables = {
        "documents": (docs, DOCUMENT_COLUMNS),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "pages": (pages, {"page_id": pa.int64(), "url": pa.string()}),
    }
    for name, (rows, columns) in tables.items():
        records = [dict(zip(columns, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def assert_equals_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query over the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(query))
    assert Counter(map(repr, df.toArrow().to_pylist())) == Counter(
        map(repr, expected.to_pylist())
    )
