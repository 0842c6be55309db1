"""Verification of prediction files that are too large for one row, stored as chunks split on record boundaries.

Each chunk is parsed independently, and line numbers are offset by the line counts of the preceding chunks. All file
pairs are then compared in one join on line number, so a large or frequently referenced file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, with_prefix
from courtcast.core.ordering import add_row_numbers_from_blocks
from courtcast.core.workspace import checkpoint, stage
from courtcast.functions import csv_text
from courtcast.operators.comparison import compare_files
from courtcast.operators.submissions import (
    header_positions,
    prediction_of,
    structure_error,
)


def verify_in_chunks(file_pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the same status and differences as `verify_submissions` for each file_id and reference_id pair.

    `chunks` holds the file_id, `offset` and file_bytes of each chunk. A file with no chunks is unreadable.
    """
    file_ids = file_pairs.select(
        F.explode(F.array("file_id", "reference_id")).alias("file_id")
    ).distinct()
    # A byte-order mark is only valid at the start of a file, so prepend an empty line to later chunks.
    content = F.concat(F.when(F.col("offset") > 0, b"\n").otherwise(b""), "file_bytes")
    records = F.posexplode(csv_text.records(content)).alias("index", "line")
    lines = stage(
        lookup(chunks, file_ids, ["file_id"], "left_semi").select(
            "file_id", "offset", records
        )
    )
    numbered_lines = add_row_numbers_from_blocks(
        lines, ["file_id"], ["offset"], "index", "line_no"
    )
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("length"))
    file_metadata = checkpoint(
        numbered_lines.where("line_no = 1")
        .select("file_id", "line")
        .join(line_counts, "file_id")
    )
    reference_metadata = with_prefix(
        file_metadata.withColumnRenamed("file_id", "id"), "reference_"
    )
    pair_metadata = lookup(
        file_pairs.join(file_metadata, "file_id", "left"),
        reference_metadata,
        ["reference_id"],
    )
    pair_metadata = pair_metadata.withColumns(
        {f"{side}header": _fields(f"{side}line") for side in ("", "reference_")}
    )
    structure_checks = checkpoint(
        pair_metadata.select(
            "file_id", "reference_id", structure_error().alias("fault")
        )
    )
    data_lines = lookup(
        numbered_lines.where("line_no > 1"),
        file_metadata.select("file_id", *header_positions(_fields())),
        ["file_id"],
    )
    parsed = data_lines.withColumn("fields", csv_text.raw_fields(F.col("line")))
    parsed = parsed.withColumn("prediction", prediction_of(F.col("fields")))
    return compare_files(
        structure_checks,
        parsed.select(
            "file_id", (F.col("line_no") - 1).alias("row_no"), "prediction.*"
        ),
    )


def _fields(line_column: str = "line") -> Column:
    return csv_text.fields(F.col(line_column))
