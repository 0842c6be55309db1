import math
import random
from hashlib import md5
from itertools import groupby
from statistics import fmean

import pytest
from courtcast.operators.submissions import verify_submissions
from courtcast.plans import submissions
from tests.support.by_hand import reference_parse_submission
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    settings,
    read_table_rows,
)


def test_submission_parsing_matches_reference_csv_reader(spark, tables_dir):
    expected = [
        (file["file_id"], row_number, *row)
        for file in read_table_rows(tables_dir, "submission_files")
        for row_number, row in enumerate(
            reference_parse_submission(file["file_bytes"])[1], 1
        )
    ]
    assert_same_rows(submissions.submission_csv_read(spark, tables_dir), expected)


def reference_verification(generated, archived) -> tuple:
    (header, rows), (archived_header, archived_rows) = reference_parse_submission(
        generated
    ), reference_parse_submission(archived)
    failures = {
        "unreadable": header is None or archived_header is None,
        "column_mismatch": header != archived_header
        or not {"ID", "Pred"} <= set(header or ()),
        "row_count_mismatch": len(rows) != len(archived_rows),
        "id_mismatch": [row[0] for row in rows] != [row[0] for row in archived_rows],
    }
    if any(failures.values()):
        return (
            next(status for status, failed in failures.items() if failed),
            *[None] * 6,
        )
    diffs = [
        abs(a - b) if a != b else 0.0
        for (_, a), (_, b) in zip(rows, archived_rows)
        if None not in (a, b)
    ]
    is_exact_match = len(diffs) == len(rows) and not any(diffs)
    checksums = md5(generated).hexdigest(), md5(archived).hexdigest()
    return (
        "compared",
        len(rows) - len(diffs),
        max(diffs, default=None),
        fmean(diffs) if diffs else None,
        is_exact_match,
        *checksums,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_submissions_are_verified_against_archived_files(spark, request, folder):
    folder = request.getfixturevalue(folder)
    files = read_table_rows(folder, "submission_files")
    content_by_id = {file["file_id"]: file["file_bytes"] for file in files}
    expected = [
        (
            file["file_id"],
            file["reference_id"],
            *reference_verification(
                file["file_bytes"], content_by_id.get(file["reference_id"])
            ),
        )
        for file in files
        if file["reference_id"] is not None
    ]
    assert len({row[2] for row in expected}) == 5
    assert_same_rows(submissions.verify_submissions(spark, folder), expected)


def test_archive_is_parsed_once(spark, odd_dir):
    assert (
        get_executed_plan(submissions.verify_submissions(spark, odd_dir)).count(
            "file_bytes:binary"
        )
        == 1
    )
