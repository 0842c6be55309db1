"""Queries that read, write, validate and restore prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.core.workspace import resolve_output_folder
from courtcast.operators import submissions
from courtcast.sources.stored import store
from courtcast.sources.tables import read_table


def submission_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all uploaded files into typed rows, numbered in file order."""
    return submissions.parse_submission_rows(
        read_table(spark, tables_dir, "submission_files")
    )


def file_checksums(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a checksum manifest of all files, which identifies byte-identical duplicates."""
    manifest = submissions.file_checksums(
        read_table(spark, tables_dir, "submission_files")
    )
    return store(manifest, f"{resolve_output_folder(spark, output_dir)}/checksums")


def verify_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each uploaded file with its archived reference by structure, values and checksum."""
    files = read_table(spark, tables_dir, "submission_files")
    return submissions.verify_submissions(files, submissions.get_archived_files(files))
