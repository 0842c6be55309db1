"""Parse and verify many small prediction files, each stored as a binary value in one row.

Each file is parsed and compared within its row, which avoids shuffling individual lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, with_prefix
from courtcast.core.workspace import checkpoint, stage
from courtcast.functions import csv_text
from courtcast.functions.numeric import distance
from courtcast.operators.comparison import COMPARED, value_report
from courtcast.sources.prediction_files import ID_HEADER, PRED_HEADER


def _split_files(files: DataFrame) -> DataFrame:
    """Add each file's data lines, header, and ID and Pred positions. A missing header or position is null."""
    # Generators evaluate each expensive expression once; a plain projection would be inlined at every use.
    split = files.withColumn(
        "records", F.explode(F.array(csv_text.records(F.col("file_bytes"))))
    )
    header = F.transform(csv_text.raw_fields(F.get("records", 0)), csv_text.unquoted)
    header_info = F.struct(header.alias("header"), *header_positions(header))
    lines = F.slice("records", 2, F.array_size("records"))
    return split.select(
        *files.columns, lines.alias("lines"), F.inline(F.array(header_info))
    )


def header_positions(header: Column) -> list[Column]:
    """Return id_at and pred_at, the 1-based positions of ID and Pred in the header, or null if absent."""
    positions = {
        "id_at": F.array_position(header, ID_HEADER),
        "pred_at": F.array_position(header, PRED_HEADER),
    }
    return [
        F.nullif(position, F.lit(0)).cast("int").alias(name)
        for name, position in positions.items()
    ]


def structure_error() -> Column:
    """Return the first error from validating header and length against reference_header and reference_length."""
    header = F.col("header")
    has_required_columns = F.array_contains(header, ID_HEADER) & F.array_contains(
        header, PRED_HEADER
    )
    return (
        F.when(header.isNull() | F.isnull("reference_header"), "unreadable")
        .when(
            (header != F.col("reference_header")) | ~has_required_columns,
            "column_mismatch",
        )
        .when(F.col("length") != F.col("reference_length"), "row_count_mismatch")
    )


def prediction_of(fields: Column) -> Column:
    """Parse matchup_id and pred from a record's raw fields. Requires the `header_positions` columns."""
    matchup_id, pred = (
        csv_text.unquoted(F.try_element_at(fields, position))
        for position in ("id_at", "pred_at")
    )
    return F.struct(
        F.when(matchup_id != "", matchup_id).alias("matchup_id"),
        csv_text.decimal_number(pred).alias("pred"),
    )


def parse_submission_rows(files: DataFrame) -> DataFrame:
    """Parse each data line into file_id, 1-based row_no, matchup_id and pred. Unparseable values are null."""
    lines = _split_files(files).select(
        "file_id", "id_at", "pred_at", F.posexplode("lines").alias("index", "line")
    )
    parsed = lines.withColumn("fields", csv_text.raw_fields(F.col("line")))
    parsed = parsed.withColumn("prediction", prediction_of(F.col("fields")))
    return parsed.select(
        "file_id", (F.col("index") + 1).cast("long").alias("row_no"), "prediction.*"
    )


def file_checksums(files: DataFrame) -> DataFrame:
    """Return each file's size and MD5, the number of files with that MD5, and whether it matches its reference."""
    checksums = checkpoint(
        files.select(
            *("file_id", "file_path", "reference_id"),
            F.octet_length("file_bytes").cast("long").alias("size_bytes"),
            F.md5("file_bytes").alias("md5"),
        )
    )
    copy_counts = checksums.groupBy("md5").agg(F.count("*").alias("copies"))
    archived = checksums.select(
        F.col("file_id").alias("reference_id"), F.col("md5").alias("archived_md5")
    )
    manifest = lookup(checksums, copy_counts, ["md5"]).join(
        archived, "reference_id", "left"
    )
    matches_reference = (F.col("md5") == F.col("archived_md5")).alias(
        "matches_reference"
    )
    return manifest.select(
        "file_id", "file_path", "size_bytes", "md5", "copies", matches_reference
    )


def get_archived_ids(files: DataFrame) -> DataFrame:
    """Return the distinct file_id of every referenced archived file, whether or not that file exists."""
    return files.select(F.col("reference_id").alias("file_id")).dropna().distinct()


def get_archived_files(files: DataFrame) -> DataFrame:
    """Return the files whose file_id appears in `get_archived_ids`."""
    return lookup(files, get_archived_ids(files), ["file_id"], "left_semi")


def _parse_file_contents(files: DataFrame, *keys: str | Column) -> DataFrame:
    rows = F.transform(F.transform("lines", csv_text.raw_fields), prediction_of)
    return _split_files(files).select(
        *keys,
        F.md5("file_bytes").alias("md5"),
        "header",
        F.array_size("lines").alias("length"),
        rows.alias("rows"),
    )


def _compare_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Replace each generated file's rows with a summary of their differences from the archived rows.

    Row count is part of the join key, so a large archived file is not replicated for every short upload.
    """
    archived = expected.select(
        "reference_id", "length", F.col("rows").alias("archived")
    )
    # Compressed size is a poor estimate of parsed size, so force a sort-merge join to avoid a broadcast.
    joined = actual.join(archived.hint("merge"), ["reference_id", "length"], "left")
    diffs = F.array_compact(F.zip_with("rows.pred", "archived.pred", distance))
    diff_sum = F.aggregate("gaps", F.lit(0.0), lambda acc, diff: acc + diff)
    return joined.withColumn("gaps", diffs).select(
        *actual.drop("rows").columns,
        (F.col("rows.matchup_id") == F.col("archived.matchup_id")).alias("same_ids"),
        (F.col("length") - F.array_size("gaps")).alias("missing"),
        F.array_max("gaps").alias("largest"),
        F.try_divide(diff_sum, F.array_size("gaps")).alias("mean"),
    )


def verify_submissions(generated: DataFrame, archive: DataFrame) -> DataFrame:
    """Validate each generated file against the file in `archive` whose file_id matches its reference_id.

    The status is the first that applies: unreadable, column_mismatch, row_count_mismatch, id_mismatch, compared.
    Difference metrics and both checksums are populated only for compared files.
    """
    actual = _parse_file_contents(
        generated.where(F.col("reference_id").isNotNull()), "file_id", "reference_id"
    )
    expected = stage(
        _parse_file_contents(archive, F.col("file_id").alias("reference_id"))
    )
    reference_meta = with_prefix(expected.drop("rows"), "reference_", ["reference_id"])
    status = (
        structure_error().when(~F.col("same_ids"), "id_mismatch").otherwise(COMPARED)
    )
    checked = (
        _compare_rows(actual, expected)
        .join(reference_meta, "reference_id", "left")
        .withColumn("status", status)
    )
    is_compared = F.col("status") == COMPARED
    return checked.select(
        *("file_id", "reference_id", "status"),
        *value_report(is_compared, F.col("missing"), F.col("largest"), F.col("mean")),
        F.when(is_compared, F.col("md5")).alias("generated_md5"),
        F.when(is_compared, F.col("reference_md5")).alias("reference_md5"),
    )
