"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from courtcast.llm.batches import (
    EncodedWords,
    iter_chunks,
    sizes_to_offsets,
    pack_binary,
    get_run_positions,
)
from courtcast.llm.corpus import valid_utf8_text

TOKEN_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CHUNK_BYTES = 3 << 20
_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 200
_TRAILING_PUNCTUATION_PATTERN = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,])$"
_PROBE_TEXT = " It's  a\tTest,\n\n12 3 . ! OF\r\nspaces. I'll, café. "


class _Encoder:
    """Tokenizer wrapper that caches token ids per distinct word when the tokenizer allows it.

    Caching requires a tokenizer that drops whitespace, is case-insensitive, and splits a trailing period or comma from
    letters. This is checked with a probe text; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        self._by_words = self._word_by_word(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._ids(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._word_by_word(texts) if self._by_words else self._one_by_one(texts)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _all_at_once(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words as one string, which halves the cost, then split the ids on end-of-word tokens."""
        ids = np.array(
            self._ids(" ".join(words.to_numpy(zero_copy_only=False))), np.uint32
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = EncodedWords.of(texts)
        parts = EncodedWords.of(
            pc.replace_substring_regex(
                words.vocabulary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        raw_parts = parts.vocabulary
        parts = parts.respelled(
            pc.if_else(
                pc.utf8_is_alpha(raw_parts), pc.ascii_lower(raw_parts), raw_parts
            )
        )
        return _expand_token_ids(
            words,
            _expand_token_ids(
                parts, self._ids_of_words(parts.vocabulary.cast(pa.string()))
            ),
        )

    def _ids_of_words(self, vocabulary: pa.Array) -> pa.ListArray:
        if len(self._words) > _CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words, self._word_ids = (
                self._words[: _CACHED_WORDS // 2],
                self._word_ids[: _CACHED_WORDS // 2],
            )
        # Build the hash table on the smaller array (the vocabulary) and probe it with the larger one (the cache).
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        for mask, tokenize in (
            (is_alpha, self._all_at_once),
            (~is_alpha, self._one_by_one),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses], new_words = len(self._words) + np.arange(
                len(misses)
            ), vocabulary.take(misses)
            batches = (
                new_words[start : start + _WORDS_PER_CALL]
                for start in range(0, len(new_words), _WORDS_PER_CALL)
            )
            self._word_ids = pa.concat_arrays([self._word_ids, *map(tokenize, batches)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)


def _expand_token_ids(words: EncodedWords, ids: pa.ListArray) -> pa.ListArray:
    """Build each text's token ids from the token ids of its vocabulary words."""
    ids_per_word = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    per_row: Sequence[str] = (),
    per_piece: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split into pieces of `max_length` tokens; only the last may be shorter.

    Returns doc_id, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` packed as
    little-endian uint32. A null or empty text yields one piece containing only `eos_id`. `tokenizer_file` is a
    `tokenizers` JSON file; it is read on the driver and serialized with the job, so executors need no local copy.

    Columns in `per_row` are copied to every piece of their row. Columns in `per_piece` must be arrays with one element
    per piece, and are exploded across the pieces. Other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so extra tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for chunk in iter_chunks(batches, limit=_CHUNK_BYTES):
            encoder = encoder or _Encoder(tokenizer_json)
            encoded = encoder.encode(chunk["text"])
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
            with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                TOKEN_DTYPE, copy=False
            )
            sizes = np.diff(offsets) + 1
            row_idx, piece_idx = get_run_positions(-(-sizes // max_length))
            lengths = np.minimum(sizes[row_idx] - piece_idx * max_length, max_length)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": lengths,
                    "ids": pack_binary(with_eos, sizes_to_offsets(lengths)),
                    **{name: chunk[name].take(row_idx) for name in per_row},
                    **{name: chunk[name].flatten() for name in per_piece},
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), valid_utf8_text(), *per_row, *per_piece
    )
    passthrough = texts.select(
        *per_row, *(F.get(name, 0).alias(name) for name in per_piece)
    )
    return texts.mapInArrow(
        tokenize_batches,
        StructType([*StructType.fromDDL(_PIECE_SCHEMA), *passthrough.schema]),
    )
