"""Tokenize documents and pack them into sequences in training order.

Token ids take about twice as much space as their text, so they are not written to disk until the final output. A
first pass computes the piece lengths, and the layout is planned from those alone. The texts are then joined to their
assigned slots, the only time they are shuffled, and tokenized again to produce the output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.workspace import stage
from courtcast.llm.corpus import select_id_and_text
from courtcast.llm.packing import pack_in_order
from courtcast.llm.tokens import tokenize_into_pieces

_SOURCE_ORDER_COLUMNS = ["file", "split", "counter"]
_SLOT_COLUMNS = ["sequence_id", "offset", "position"]


def tokenize_and_pack(
    documents: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return the output of `tokenize_into_pieces` with the sequence_id, offset and position from `pack_in_order`.

    Training order follows row order: storage order with files sorted by name, or partition order otherwise. Duplicate
    rows and rows with a null id are each packed, null text yields only the end token, and extra columns are ignored.
    """
    texts_df = _with_source_order(select_id_and_text(documents))
    # Two scans may be split differently, so join on a content hash. Including the file reduces skew from duplicates.
    content_key = F.concat_ws(
        "\0", "file", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"
    )
    texts_df = texts_df.withColumn("content", F.unhex(F.md5(content_key)))
    pieces_df = tokenize_into_pieces(
        texts_df,
        tokenizer_file,
        capacity,
        eos_id,
        per_row=[*_SOURCE_ORDER_COLUMNS, "content"],
    )
    layout_df = pack_in_order(
        pieces_df.select(*_SOURCE_ORDER_COLUMNS, "content", "piece", "length"),
        capacity,
        [*_SOURCE_ORDER_COLUMNS, "piece"],
    )
    sorted_slots = F.sort_array(
        F.collect_list(F.struct("piece", *_SLOT_COLUMNS))
    ).alias("seats")
    slots_df = stage(
        layout_df.groupBy(*_SOURCE_ORDER_COLUMNS, "content")
        .agg(sorted_slots)
        .select("content", *(f"seats.{name}" for name in _SLOT_COLUMNS))
    )
    joined_df = (
        texts_df.select("content", "doc_id", "text")
        .dropDuplicates(["content"])
        .join(slots_df.hint("merge"), "content")
    )
    return tokenize_into_pieces(
        joined_df, tokenizer_file, capacity, eos_id, per_piece=_SLOT_COLUMNS
    )


def _with_source_order(df: DataFrame) -> DataFrame:
    """Add the columns that record each row's source order.

    Spark reads the largest files first, so the partition order of a stored table does not match its storage order.
    """
    indexed_df = df.withColumn("counter", F.monotonically_increasing_id())
    try:
        return indexed_df.withColumns(
            {"file": F.input_file_name(), "split": F.input_file_block_start()}
        )
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return indexed_df.withColumns({"file": F.lit(""), "split": F.lit(0)})
