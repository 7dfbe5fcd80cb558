"""Queries that run each operator with production settings on its full input table in a data directory.

When an operator returns texts or ids, its query returns their counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.columns import quoted
from skyledger.llm import (
    chat,
    decontamination,
    extraction,
    licenses,
    lines,
    packing,
    quality,
    simhash,
)
from skyledger.llm.license_notices import MENTIONS
from skyledger.llm.substrings import remove_repeated_substrings
from skyledger.llm.suffixes import remove_repeated_bytes


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return decontamination.detect_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the position of each chunk."""
    return packing.pack(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicates(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in many documents from the same source, and count them per document."""
    return lines.drop_boilerplate_lines(table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "source", "n_lines", "n_dropped_lines", "text"
    )


def rotated_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant, with loss on that participant's turns."""
    return chat.rotate_perspectives(table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds computed for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.assess_quality(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that also appear in an earlier document."""
    normalized_text = r"trim(regexp_replace(coalesce(text, ''), r'[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+', ' '))"
    return remove_repeated_substrings(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text}, 256) AS kept_sha256",
        "bigint(size(removed)) AS n_spans",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in each document. The base columns count only short, generic mentions."""
    mention_labels = ", ".join(quoted(notice.label) for notice in MENTIONS)
    return (
        licenses.scan_licenses(table(spark, data_dir, "documents"))
        .selectExpr(
            "doc_id",
            "n_words",
            "licenses",
            f"filter(licenses, found -> found.label IN ({mention_labels})) AS base",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
            "coalesce(array_max(licenses.score), 0D) AS score",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extraction.extract_main_text(table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 100 or more bytes that also occur earlier in the corpus."""
    return remove_repeated_bytes(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
