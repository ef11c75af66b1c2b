"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the session, the previous stage's full output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names, and leave nulls unchanged. Every stage processes texts
without truncation, treats a null id like any other id, and returns an empty result for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.llm import jobs
from ludolens.llm.exact_dedup import drop_exact_duplicates
from ludolens.llm.linear_models import filter_by_prediction
from ludolens.llm.mixing import assign_cyclic_weights, plan_mix
from ludolens.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from ludolens.llm.simhash import drop_near_duplicates
from ludolens.llm.tokenization import resolve_tokenizer_path
from ludolens.session import build_session
from ludolens.sources.warehouse import Warehouse

log = logging.getLogger("ludolens.pipeline")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the documents and labels in ``sf_dir``.

    Null and empty texts are scored by the bias alone. A score of exactly 0.5 passes, and duplicates score the same.
    """
    model = jobs.quality_model(
        jobs.read("documents", spark, sf_dir), jobs.read("labels", spark, sf_dir)
    )
    return filter_by_prediction(docs, model, label=1)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text equals empty text; null ids rank lowest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster of similar SimHash fingerprints.

    Null and blank texts form one cluster. A null id is kept only if its cluster has no other id.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and shuffle them. Each document is sampled zero to three times.

    A null source is a separate source, null and empty texts have zero weight, and duplicates are sampled together.
    """
    return (
        plan_mix(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHT_CYCLE))
        .apply(docs)
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum, and its position in a sequence.

    Null or empty texts yield only the end token, long texts are split, and every occurrence of a document is packed.
    """
    chunks = chunk_documents(
        docs,
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        jobs.SEQUENCE_TOKENS,
        jobs.END_ID,
    )
    return pack_pieces(chunks, jobs.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Results are stored as warehouse tables in ``work_dir``, which defaults to a new location in the shared directory.
    Completed stages are skipped, so new or changed input requires a new ``work_dir``.
    """
    warehouse = Warehouse(spark, work_dir)
    if warehouse.mark("input", str(sf_dir)) != str(sf_dir):
        raise ValueError(f"{work_dir} holds a run over {warehouse.mark('input')}.")
    df = jobs.read("documents", spark, sf_dir)
    for name, stage in STAGES:
        if name not in warehouse:
            with warehouse.commit() as commit:
                commit.put(name, stage(spark, df, sf_dir))
                commit.set_mark("input", str(sf_dir))
        df = warehouse.read(name)
        if log.isEnabledFor(logging.INFO):
            log.info("%s gave %d rows", name, df.count())
    return df


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row per padded sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    parser.add_argument(
        "--work-dir",
        help="where the stages' results are kept; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    packed_df = run(build_session(), args.data_dir, args.work_dir)
    assemble_sequences(
        packed_df, jobs.SEQUENCE_TOKENS, pad_id=jobs.END_ID
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
