"""A sharded vocabulary of any size that exchanges per-word values with blocks of texts.

Each block dictionary-encodes its words, ordered by shard. A block and a shard exchange a single row of packed values,
so a word is shuffled once per block regardless of its frequency (as in Zhou et al., AAIM 2008). A task holds one block
or one shard in memory at a time. The shard count scales with the corpus, and each shard's input rows are streamed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.workspace import (
    passing_scratch,
    shuffle_file_cleanup,
    session_setting,
    stage,
    estimate_partition_count,
)
from courtcast.llm.batches import (
    EncodedWords,
    iter_chunks,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from courtcast.llm.corpus import select_id_and_text

CODE, COUNT = np.dtype("<i4"), np.dtype("<i8")

# Sentinels that cannot collide with real words. `UNSEEN_WORD` is the out-of-vocabulary entry at index 0 of every shard.
END_WORD, UNSEEN_WORD = "\n", ""
# Blocks are processed in this many waves, so shuffle files hold only one wave's values at a time.
NUM_WAVES = 2

_BYTES_PER_TASK = 48 << 20
_WORDS_PER_CALL = 20_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]


@contextmanager
def trading(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for the large rows of `EncodedBlocks`; clean up scratch and shuffle files on exit."""
    with passing_scratch(spark), shuffle_file_cleanup(spark), session_setting(
        spark, _BATCH_SETTING, str(_BATCH_BYTES)
    ):
        yield


def _estimate_task_count(documents: DataFrame) -> int:
    """Estimate the number of tasks, or shards, needed to keep the data size of each bounded."""
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    return estimate_partition_count(
        documents.sparkSession, total_bytes or 0, _BYTES_PER_TASK
    )


def hash_words(words: pa.Array) -> np.ndarray:
    batches = pa.table({"word": words}).to_batches(_WORDS_PER_CALL)
    return np.concatenate(
        [
            pd.util.hash_array(batch["word"].to_numpy(False), categorize=False)
            for batch in batches
        ]
    )


def split_word_lists(batch: pa.RecordBatch) -> pa.ListArray:
    return pc.split_pattern(batch["words"], " ")


def _map_sorted_groups(
    df: DataFrame,
    sort_cols: Sequence[str | Column],
    num_tasks: int,
    func: BatchTransform,
    schema: str,
) -> DataFrame:
    """Group by the first of `sort_cols` and stream each group through `func`, sorted by `sort_cols`."""
    key = sort_cols[0]

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            starts = np.unique(batch[key].to_numpy(), return_index=True)[1]
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([*starts, len(batch)])
            )

    def apply_to_groups(batches: Batches) -> Batches:
        for _, group in groupby(
            split_by_key(batches), lambda batch: batch[key][0].as_py()
        ):
            yield from func(group)
            pa.default_memory_pool().release_unused()

    return (
        df.repartition(num_tasks, key)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(apply_to_groups, schema)
    )


class EncodedBlocks(NamedTuple):
    """Staged `texts` (doc_id, symbols) and their `words` (shard, words, counts), both keyed by wave and block.

    Each text is split into ASCII-lowercased words followed by `END_WORD`. Its symbols index into its block's words.
    """

    texts: DataFrame
    words: DataFrame
    shards: int
    tasks: int

    @classmethod
    def of(
        cls, documents: DataFrame, block_bytes: int, shards: int | None = None
    ) -> EncodedBlocks:
        """Encode documents into blocks. To look them up in an existing vocabulary, pass its shard count as `shards`."""
        # Group texts of similar length, since the longest text determines how many steps a block takes.
        texts = select_id_and_text(documents).sortWithinPartitions(
            F.octet_length("text")
        )
        num_tasks = _estimate_task_count(documents)
        encode = partial(
            _encode_blocks, shards=shards or num_tasks, block_bytes=block_bytes
        )
        schema = "doc_id bigint, symbols binary, shard bigint, words string, counts binary, wave bigint, block bigint"
        encoded = stage(texts.mapInArrow(encode, schema))
        return cls(
            encoded.where("shard is null").select("wave", "block", "doc_id", "symbols"),
            encoded.where("shard is not null").select(
                "wave", "block", "shard", "words", "counts"
            ),
            shards or num_tasks,
            max(num_tasks, shards or 0),
        )

    def wave(self, wave_id: int) -> EncodedBlocks:
        in_wave = F.col("wave") == wave_id
        return self._replace(
            texts=self.texts.where(in_wave), words=self.words.where(in_wave)
        )

    def vocabulary(self) -> DataFrame:
        """Return one row per shard with its `size`, its `words` and their corpus-wide `counts`."""
        oov_columns = (
            F.col("id").alias("shard"),
            F.lit(UNSEEN_WORD).alias("words"),
            F.lit(bytes(8)).alias("counts"),
        )
        headers = self.words.sparkSession.range(self.shards).select(*oov_columns)
        return self.by_shard(
            headers,
            self.words,
            _gather_shard_values,
            "shard bigint, size bigint, words string, counts binary",
        )

    def routes(self, vocabulary: DataFrame) -> DataFrame:
        """Build the routing table: per block and shard, the indices (`places`) of the block's words in the shard."""
        schema = "wave bigint, block bigint, shard bigint, places binary"
        return self.by_shard(
            vocabulary.select("shard", "words"),
            self.words,
            _lookup_word_indices,
            schema,
        )

    def with_values(
        self,
        routes: DataFrame,
        values: DataFrame,
        func: Callable[[pa.Table, pa.Table], Batches],
        schema: str,
    ) -> DataFrame:
        """Apply `func(texts, block_values)` to every block.

        `values` has shard, size, and binary columns with one fixed-width record per word. `block_values` holds the
        block's routes with its subset of those columns; when concatenated, they have one record per block symbol.
        """
        value_cols = values.drop("shard", "size").columns
        values_schema = ", ".join(
            [
                "block bigint, shard bigint, places binary",
                *(f"{name} binary" for name in value_cols),
            ]
        )
        block_values = self.by_shard(
            values, routes, partial(_scatter_to_blocks, names=value_cols), values_schema
        )

        def process_block(batches: Batches) -> Batches:
            table = pa.Table.from_batches(batches)
            return func(
                table[: table["shard"].null_count], table[table["shard"].null_count :]
            )

        combined = self.texts.unionByName(block_values, allowMissingColumns=True)
        return _map_sorted_groups(
            combined,
            ["block", "shard", F.length("symbols").desc()],
            self.tasks,
            process_block,
            schema,
        )

    def by_shard(
        self, headers: DataFrame, rows: DataFrame, func: BatchTransform, schema: str
    ) -> DataFrame:
        """For each shard, stream its single row from `headers` followed by its `rows` through `func`."""
        combined = headers.unionByName(rows, allowMissingColumns=True)
        return _map_sorted_groups(
            combined, ["shard", "block"], self.tasks, func, schema
        )


def _iter_word_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[list[tuple[pa.Array, EncodedWords]]]:
    """Yield each block as a list of small (doc ids, encoded words) chunks. The raw texts are not retained."""
    chunks, num_bytes = [], 0
    for chunk in iter_chunks(batches, limit=min(block_bytes, _BATCH_BYTES)):
        # Copy the ids, since a slice would keep its whole batch in memory.
        chunks.append(
            (
                pa.concat_arrays([chunk["doc_id"]]),
                EncodedWords.of(pc.ascii_lower(chunk["text"])),
            )
        )
        if (num_bytes := num_bytes + chunk.nbytes) >= block_bytes:
            yield chunks
            chunks, num_bytes = [], 0
    if chunks:
        yield chunks


def _encode_blocks(batches: Batches, shards: int, block_bytes: int) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for block_idx, block in enumerate(_iter_word_blocks(batches, block_bytes)):
        doc_ids, chunks = zip(*block)
        vocabularies = [
            pa.array([END_WORD]),
            *(chunk.vocabulary.cast(pa.string()) for chunk in chunks),
        ]
        encoded, starts = pa.concat_arrays(vocabularies).dictionary_encode(), np.cumsum(
            list(map(len, vocabularies))
        )
        vocabulary = encoded.dictionary
        shard_ids = (hash_words(vocabulary) % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        inverse_order = np.empty(len(vocabulary), CODE)
        inverse_order[order] = np.arange(len(vocabulary))
        codes = inverse_order[encoded.indices.to_numpy()]
        terminated = (
            np.insert(codes[start:][chunk.codes], chunk.offsets[1:], codes[0])
            for start, chunk in zip(starts, chunks)
        )
        symbols = np.concatenate(list(terminated))
        lengths = np.concatenate([chunk.sizes + 1 for chunk in chunks])
        used_shards, shard_sizes = np.unique(shard_ids, return_counts=True)
        shard_offsets = sizes_to_offsets(shard_sizes)
        text_columns = {
            "doc_id": pa.concat_arrays(doc_ids),
            "symbols": pack_binary(symbols, sizes_to_offsets(lengths)),
        }
        word_columns = {
            "shard": used_shards.astype(np.int64),
            "words": _join_words(vocabulary.take(order), shard_offsets),
            "counts": pack_binary(np.bincount(symbols).astype(COUNT), shard_offsets),
        }
        table = pa.concat_tables(
            [pa.table(text_columns), pa.table(word_columns)], promote_options="default"
        )
        table = table.append_column(
            "wave", pa.repeat((partition_id + block_idx) % NUM_WAVES, len(table))
        )
        yield from table.append_column(
            "block", pa.repeat(partition_id << 32 | block_idx, len(table))
        ).to_batches()


def _join_words(words: pa.Array, offsets: Sequence[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " "
    )


def _gather_shard_values(batches: Batches) -> Batches:
    words = pa.array([], pa.string())
    counts = np.empty(0, COUNT)
    for batch in batches:
        encoded = pa.concat_arrays(
            [words, split_word_lists(batch).flatten().cast(pa.string())]
        ).dictionary_encode()
        batch_counts, _ = unpack_binary(batch["counts"], COUNT)
        words = encoded.dictionary
        counts = np.bincount(
            encoded.indices.to_numpy(), np.append(counts, batch_counts)
        ).astype(COUNT)
    columns = {
        "size": [len(words)],
        "words": _join_words(words, [0, len(words)]),
        "counts": [counts.tobytes()],
    }
    yield pa.record_batch({"shard": batch["shard"][:1], **columns})


def split_first_batch(batches: Batches) -> tuple[pa.RecordBatch, Batches]:
    """Split the batches that `EncodedBlocks.by_shard` passes to its callback into the header row and the rest."""
    first = next(batches)
    return first[:1], filter(len, chain([first[1:]], batches))


def _lookup_word_indices(batches: Batches) -> Batches:
    shard, requests = split_first_batch(batches)
    shard_words = split_word_lists(shard).flatten()
    for batch in requests:
        requested_words = split_word_lists(batch)
        indices = (
            pc.index_in(requested_words.flatten(), shard_words)
            .fill_null(0)
            .to_numpy()
            .astype(CODE)
        )
        packed = pack_binary(indices, requested_words.offsets.to_numpy())
        yield batch.select(["wave", "block", "shard"]).append_column("places", packed)


def _scatter_to_blocks(batches: Batches, names: Sequence[str]) -> Batches:
    shard, routes = split_first_batch(batches)
    size = shard["size"][0].as_py()
    tables = {
        name: np.frombuffer(shard[name][0].as_buffer(), np.uint8).reshape(size, -1)
        for name in names
    }
    for batch in iter_chunks(routes, "places"):
        (indices, offsets), block_values = unpack_binary(
            batch["places"], CODE
        ), batch.select(["block", "shard", "places"])
        for name, records in tables.items():
            packed = pack_binary(
                records.take(indices, axis=0).ravel(), offsets * records.shape[1]
            )
            block_values = block_values.append_column(name, packed)
        yield block_values
