"""Exact token counting without materializing tokens. Tasks apply BPE merges to whole chunks of texts with no shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import iter_chunks
from courtcast.llm.corpus import valid_utf8_text, text_or_empty
from courtcast.llm.counters import (
    SPLIT_PATTERN,
    MergeListCounter,
    SentencePieceCounter,
    RankFileCounter,
)

_CHUNK_BYTES = 8 << 20


def count_tokens(
    documents: DataFrame, tokenizer_file: str, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return doc_id, `n_bytes` and `n_tokens` for each input row, without adding BOS or EOS tokens.

    Invalid UTF-8 bytes are tokenized as U+FFFD. Null or empty text has counts of 0. Duplicate rows and rows with a null
    id are each counted, and extra columns are ignored. Memory scales with the longest text, and runtime is roughly
    linear in its length. With `.model` files only, a run of spaces may take one iteration per space.

    `tokenizer_file` must be a BPE tokenizer and is shipped with the job; any other type raises ValueError. Supported
    formats are a byte-level `tokenizers` `.json` file, a `sentencepiece` `.model` file, and a `.tiktoken` rank file,
    which uses `split_pattern` for pre-tokenization. Special token strings count as a single token with `.json` files
    and as ordinary text with the other formats.
    """
    counter_factories = {
        ".json": MergeListCounter,
        ".model": SentencePieceCounter,
        ".tiktoken": partial(RankFileCounter, pattern=split_pattern),
    }
    path = Path(tokenizer_file)
    if path.suffix not in counter_factories:
        raise ValueError(
            f"{tokenizer_file} is no tokenizer file: it must end in one of {', '.join(counter_factories)}"
        )
    create_counter = partial(counter_factories[path.suffix], path.read_bytes())
    # Fail fast on the driver if the tokenizer is unsupported, rather than in every task.
    create_counter()

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for chunk in iter_chunks(batches, limit=_CHUNK_BYTES):
            counter = counter or create_counter()
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(counter.count(chunk["text"]))
            )

    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), n_bytes, valid_utf8_text()
    )
    return texts_df.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
