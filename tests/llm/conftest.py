import os

import pytest

from tests.llm.samples import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder of tokenizer files", False
    )
