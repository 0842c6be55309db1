"""A hidden Markov language model with per-state emission probabilities over the full corpus vocabulary.

Each text is tokenized into words, with A to Z lowercased, followed by one end token. The table of expected emission
counts per state and word grows with the vocabulary. Each Baum-Welch iteration joins blocks of texts to the entries they
need, then aggregates the new counts by word. Only the start counts, transition counts and per-state totals are shared
by all tasks. With a single state, the model is equivalent to a unigram model with add-one smoothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.workspace import new_scratch_path, stage
from courtcast.llm.batches import iter_chunks, pack_binary, unpack_binary
from courtcast.llm.hidden_markov import HiddenMarkovModel
from courtcast.llm.word_shards import (
    CODE,
    COUNT,
    NUM_WAVES,
    Batches,
    EncodedBlocks,
    split_first_batch,
    split_word_lists,
    trading,
    hash_words,
)

# Training computes and stores expected counts in single precision. Sums and scores use double precision.
WEIGHT_DTYPE = np.dtype("<f4")

_WEIGHT_SCHEMA = "shard bigint, size bigint, weights binary, totals array<double>"
_TRAINING_CHUNK_SYMBOLS = 300_000
_SCORING_CHUNK_SYMBOLS = 1_500_000


@dataclass(frozen=True)
class ModelSettings:
    """Language model settings. Each of the `iterations` is a full pass over every training text.

    A task processes about `block_bytes` of text at a time. The block size only affects the model through rounding.
    """

    states: int = 8
    iterations: int = 5
    block_bytes: int = 32 << 20
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose `vocabulary`, split into `shards`, holds each word's count and per-state emission `weights`.

    `totals` holds the expected counts summed over all words. `tokens` and `types` are the total and distinct token
    counts of the training data.
    """

    vocabulary: DataFrame
    shards: int
    totals: HiddenMarkovModel
    tokens: int
    types: int
    settings: ModelSettings

    @classmethod
    def fit(
        cls, documents: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Count words and train the model on all texts with Baum-Welch. Input rows are not deduplicated.

        Each iteration is materialized, so losing an executor recomputes at most part of one iteration. A very long text
        needs memory for its symbols and distinct words, but no extra memory for the recursion.
        """
        spark = documents.sparkSession
        states = settings.states
        model_path = new_scratch_path(spark, "language-model")
        with trading(spark):
            blocks = EncodedBlocks.of(documents, settings.block_bytes)
            words = stage(blocks.vocabulary())
            routes = stage(blocks.routes(words))
            # An iteration needs the previous weights and the partial sums of each wave. Older tables are overwritten.
            scratch_paths = cycle(
                [new_scratch_path(spark, "weights") for _ in range(1 + NUM_WAVES)]
            )
            initial = words.mapInArrow(
                partial(_init_weights, settings=settings),
                f"{_WEIGHT_SCHEMA}, tokens bigint",
            )
            weights = _materialize(initial, next(scratch_paths))
            tokens, types = weights.agg(
                F.sum("tokens"), F.sum(F.col("size") - 1)
            ).first()
            totals = _collect_totals(weights, states).with_lasting_states()
            for _ in range(settings.iterations):
                weights = _compute_expected_counts(
                    blocks, routes, weights, totals, types, scratch_paths
                )
                totals = _collect_totals(weights, states)
            vocabulary = _materialize(
                words.join(weights.select("shard", "weights").hint("merge"), "shard"),
                model_path,
            )
        return cls(vocabulary, blocks.shards, totals, tokens, types, settings)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id and the following columns for each input row. A null or empty text has only the end token.

        - n_tokens, n_known: the number of tokens in the text, and how many of them were seen in training.
        - train_tokens: the number of training tokens, N.
        - base_score: the sum of log10((c + 1) / (N + V + 1)), for V distinct tokens and a token's count c.
        - score: the exact log10 probability of the whole text, with out-of-vocabulary words mapped to one token.
        """
        spark = documents.sparkSession
        values = self.vocabulary.drop("words")
        score_fn = partial(_score_block, totals=self.totals, types=self.types)
        path = new_scratch_path(spark, "scores")
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double"
        with trading(spark):
            for blocks in map(
                EncodedBlocks.of(
                    documents, self.settings.block_bytes, self.shards
                ).wave,
                range(NUM_WAVES),
            ):
                blocks.with_values(
                    blocks.routes(self.vocabulary), values, score_fn, schema
                ).write.parquet(path, "append")
        scored = spark.read.schema(schema).parquet(path)
        base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
            self.tokens + self.types + 1
        )
        train_tokens = F.lit(self.tokens).cast("bigint").alias("train_tokens")
        return scored.select(
            "doc_id",
            "n_tokens",
            "n_known",
            train_tokens,
            base_score.alias("base_score"),
            "score",
        )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _collect_totals(weights: DataFrame, states: int) -> HiddenMarkovModel:
    sums = weights.select(F.posexplode("totals")).groupBy("pos").sum("col").collect()
    return HiddenMarkovModel.view_of(
        np.array([total for _, total in sorted(sums)]).reshape(-1, states)
    )


def _build_shard_row(
    shard: pa.RecordBatch, transitions: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    weights = weights.astype(WEIGHT_DTYPE)
    totals = np.append(transitions, weights.sum(axis=0, dtype=np.float64))
    row = {"size": [len(weights)], "weights": [weights.tobytes()], "totals": [totals]}
    return pa.record_batch({"shard": shard["shard"][:1], **row})


def _init_weights(batches: Batches, settings: ModelSettings) -> Batches:
    """Initialise weights as word count times log-normal noise, seeded by the word's hash rather than its position."""
    states = settings.states
    salts = np.random.default_rng(settings.seed).integers(
        2**64, size=states, dtype=np.uint64
    )
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        hashes = pd.util.hash_array(
            (hash_words(split_word_lists(shard).flatten())[:, None] ^ salts).ravel()
        )
        radius, angle = (
            hashes.view(np.uint32).reshape(-1, 2).T.astype(WEIGHT_DTYPE, order="C") + 1
        ) / 2**32
        noise = np.exp(
            np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
        ).reshape(-1, states)
        counts, _ = unpack_binary(shard["counts"], COUNT)
        row = _build_shard_row(
            shard, np.zeros((1 + states, states)), counts[:, None] * noise
        )
        yield row.append_column("tokens", pa.array([counts.sum()]))


def _build_block_hmm(
    parcels: pa.Table, totals: HiddenMarkovModel, types: int, dtype: np.dtype
) -> HiddenMarkovModel:
    weights, _ = unpack_binary(parcels["weights"], WEIGHT_DTYPE)
    # The vocabulary size always includes the end token as well as the out-of-vocabulary token.
    return totals.normalised(
        weights.reshape(-1, len(totals.start)), max(types, 1) + 1, dtype
    )


def _compute_expected_counts(
    blocks: EncodedBlocks,
    routes: DataFrame,
    weights: DataFrame,
    totals: HiddenMarkovModel,
    types: int,
    paths: Iterator[str],
) -> DataFrame:
    """Run one Baum-Welch iteration, reusing the weight lookup's `routes` to shuffle counts back to their shards."""
    count_fn = partial(_compute_block_counts, totals=totals, types=types)
    values = weights.select("shard", "size", "weights")
    sum_fn = partial(_sum_shard_counts, states=len(totals.start))
    sums = weights.select("shard", "size")
    schema = "block bigint, shard bigint, places binary, weights binary, moves binary"
    for wave in range(NUM_WAVES):
        block_counts = blocks.wave(wave).with_values(
            routes.where(F.col("wave") == wave), values, count_fn, schema
        )
        sums = _materialize(
            blocks.by_shard(sums, block_counts, sum_fn, _WEIGHT_SCHEMA), next(paths)
        )
    return sums


def _compute_block_counts(
    texts: pa.Table, parcels: pa.Table, totals: HiddenMarkovModel, types: int
) -> Batches:
    hmm = _build_block_hmm(parcels, totals, types, WEIGHT_DTYPE)
    counts = HiddenMarkovModel(*(np.zeros(param.shape, order="F") for param in hmm))
    for chunk in _chunk_by_symbols(texts, _TRAINING_CHUNK_SYMBOLS):
        hmm.count_into(counts, *unpack_binary(chunk["symbols"], CODE))
    _, offsets = unpack_binary(parcels["places"], CODE)
    # Attach the block's start and transition counts to its first output row only.
    transitions = [np.vstack(counts[:2]).tobytes(), *[b""] * (len(parcels) - 1)]
    weights = pack_binary(
        counts.emission.astype(WEIGHT_DTYPE, order="C").ravel(),
        offsets * len(totals.start),
    )
    block_counts = parcels.select(["block", "shard", "places"]).append_column(
        "weights", weights
    )
    yield from block_counts.append_column("moves", pa.array(transitions)).to_batches()


def _sum_shard_counts(batches: Batches, states: int) -> Batches:
    """Add a shard's counts from one wave to its running totals from any previous waves."""
    shard, block_counts = split_first_batch(batches)
    emissions = np.zeros((states, shard["size"][0].as_py()))
    transitions = np.zeros((1 + states) * states)
    if not shard["weights"].null_count:
        emissions += (
            unpack_binary(shard["weights"], WEIGHT_DTYPE)[0].reshape(-1, states).T
        )
        transitions += shard["totals"][0].as_py()[: len(transitions)]
    for batch in iter_chunks(block_counts, "weights", 16 << 20):
        word_indices = unpack_binary(batch["places"], CODE)[0].astype(np.intp)
        for total, counts in zip(
            emissions,
            unpack_binary(batch["weights"], WEIGHT_DTYPE)[0].reshape(-1, states).T,
        ):
            np.add.at(total, word_indices, counts.astype(total.dtype))
        transitions += (
            unpack_binary(batch["moves"], transitions.dtype)[0]
            .reshape(-1, len(transitions))
            .sum(axis=0)
        )
    yield _build_shard_row(shard, transitions, emissions.T)


def _score_block(
    texts: pa.Table, parcels: pa.Table, totals: HiddenMarkovModel, types: int
) -> Batches:
    hmm, (counts, _) = _build_block_hmm(
        parcels, totals, types, np.float64
    ), unpack_binary(parcels["counts"], COUNT)
    is_known = counts > 0
    log_counts = np.log10(counts + 1)
    for chunk in _chunk_by_symbols(texts, _SCORING_CHUNK_SYMBOLS):
        symbols, offsets = unpack_binary(chunk["symbols"], CODE)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    is_known[symbols], offsets[:-1], dtype=np.int64
                ),
                "log_counts": np.add.reduceat(log_counts[symbols], offsets[:-1]),
                "score": hmm.log10_likelihoods(symbols, offsets),
            }
        )


def _chunk_by_symbols(texts: pa.Table, symbols_per_chunk: int) -> Batches:
    return iter_chunks(
        texts.combine_chunks().to_batches(),
        "symbols",
        symbols_per_chunk * CODE.itemsize,
    )
