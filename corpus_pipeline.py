"""Preprocess raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing `documents` and `benchmark`.
Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, lines, packing, quality, simhash
from skyledger.llm.frames import materialize
from skyledger.llm.queries import table
from skyledger.scratch import ScratchFolder
from skyledger.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return quality.filter_by_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each source's boilerplate lines and recompute `n_chars` if present."""
    cleaned = lines.drop_boilerplate_lines(docs, with_counts=False)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one document per near-duplicate cluster."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in shared scratch storage and deleted once the next stage's output is written.
    """
    docs = table(spark, sf_dir, "documents")
    input_scratch = nullcontext()
    for _, stage in STAGES:
        output_scratch = ScratchFolder(spark)
        with input_scratch:
            docs = materialize(stage(spark, docs, sf_dir), output_scratch)
        input_scratch = output_scratch
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks to a new directory."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
