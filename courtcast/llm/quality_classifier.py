"""A quality classifier that learns passage weights from document-level labels.

Each passage of a text is encoded, the passages are pooled with gated attention, and the weighted mean is scored. This
lets one low-quality passage determine a long document's score, where a plain average would dilute it. Encoding and
scoring need no shuffle; only a bounded sample of encoded passages is collected to the driver for fitting.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.workspace import stage
from courtcast.llm.attention import GatedAttention
from courtcast.llm.batches import (
    EncodedWords,
    iter_chunks,
    sizes_to_offsets,
    pack_binary,
    get_run_positions,
    unpack_binary,
)
from courtcast.llm.corpus import select_id_and_text, labelled_sample

# Byte classes counted in the passage features. All other bytes, such as those of accented letters, share one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        sum(k for k, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
_WORD_LENGTHS, _WORD_BUCKETS = 16, 64
_STORAGE_DTYPE = np.dtype("<f2")

NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 3


@dataclass(frozen=True)
class ClassifierSettings:
    """Fitting samples at most `sample_documents` whole labelled documents, with at most `sample_passages` in total."""

    passage_words: int = 64
    hidden: int = 16
    steps: int = 1200
    sample_documents: int = 10_000
    sample_passages: int = 100_000
    seed: int = 42


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with `NUM_FEATURES` features per passage, and each text's row offset into it.

    Each text is split evenly into the fewest passages of at most `passage_words` words; a text with no words yields one
    empty passage. Features are the square roots of: the relative frequency of each byte class, word length and word hash
    bucket, the fractions of words that repeat the previous word or any earlier word, and the passage's fill ratio.
    """
    words = EncodedWords.of(texts)
    passage_counts = np.maximum(-(-words.sizes // passage_words), 1)
    offsets, (row, position) = sizes_to_offsets(passage_counts), get_run_positions(
        words.sizes
    )
    passage_idx = offsets[row] + position * passage_counts[row] // words.sizes[row]
    num_passages = offsets[-1]
    sizes = np.bincount(passage_idx, minlength=num_passages)

    def compute_frequencies(
        row_idx: np.ndarray, bin_idx: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * num_bins + bin_idx, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    lowercase_words = (
        pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    buckets = np.fromiter(map(zlib.crc32, lowercase_words), np.int64) % _WORD_BUCKETS
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    word_bytes = b"".join(texts.cast(pa.binary()).to_pylist()).translate(
        None, string.whitespace.encode()
    )
    keys = passage_idx << 32 | words.codes
    repeats = [
        np.bincount(passage_idx[1:][np.diff(ordered_keys) == 0], minlength=num_passages)
        for ordered_keys in (keys, np.sort(keys))
    ]
    features = np.column_stack(
        [
            compute_frequencies(
                passage_idx.repeat(lengths),
                _BYTE_TO_CLASS[np.frombuffer(word_bytes, np.uint8)],
                len(_BYTE_CLASSES) + 1,
            ),
            compute_frequencies(
                passage_idx, np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            ),
            compute_frequencies(passage_idx, buckets[words.codes], _WORD_BUCKETS),
            *(count / np.maximum(sizes, 1) for count in repeats),
            sizes / passage_words,
        ]
    )
    return np.sqrt(features, dtype=np.float32), offsets


@dataclass(frozen=True)
class QualityClassifier:
    network: GatedAttention
    centre: np.ndarray
    passage_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> QualityClassifier:
        """Fit the classifier on text features only. `labels` has doc_id and `label`, where 1 means good quality.

        Null labels are ignored, and identical texts are deduplicated and given their mean label. If no documents are
        labelled, every score is 0.5.
        """
        bags = _build_training_bags(
            labelled_sample(documents, labels, settings.sample_documents), settings
        )
        rng = np.random.default_rng(settings.seed)
        network = GatedAttention.initial(NUM_FEATURES, settings.hidden, rng)
        centre = np.zeros(NUM_FEATURES, np.float32)
        if len(bags):
            values, offsets = unpack_binary(bags["features"], _STORAGE_DTYPE)
            features = values.astype(np.float32).reshape(-1, NUM_FEATURES)
            centre = features.mean(axis=0)
            features -= centre
            targets = bags["label"].to_numpy().astype(np.float32)
            network.train(
                features, offsets // NUM_FEATURES, targets, rng, settings.steps
            )
        return cls(network, centre, settings.passage_words)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, a `score` from 0 to 1 and per-passage `attention` weights for each input row.

        A null or empty text is scored as one empty passage.
        """
        network = self.network
        centre = self.centre
        passage_words = self.passage_words

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                features, offsets = encode_passages(chunk["text"], passage_words)
                output = network.forward(
                    (features - centre).astype(np.float64), offsets
                )
                attention = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), output.attention
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "score": output.score,
                        "attention": attention,
                    }
                )

        return select_id_and_text(documents).mapInArrow(
            score_batches, "doc_id bigint, score double, attention array<double>"
        )


def _build_training_bags(sample: DataFrame, settings: ClassifierSettings) -> pa.Table:
    """Encode the sample and collect it in text hash order, up to the `sample_passages` limit."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features, offsets = encode_passages(chunk["text"], settings.passage_words)
            packed = pack_binary(
                features.astype(_STORAGE_DTYPE).ravel(), offsets * NUM_FEATURES
            )
            columns = {
                "draw": chunk["draw"],
                "label": chunk["label"],
                "passages": np.diff(offsets),
                "features": packed,
            }
            yield pa.record_batch(columns)

    hashed_sample = sample.withColumn("draw", F.xxhash64("text"))
    max_passages = settings.sample_passages
    bags = hashed_sample.mapInArrow(
        encode_batches, "draw bigint, label double, passages bigint, features binary"
    )
    bags = stage(bags.where(F.col("passages") <= max_passages))
    sizes = bags.select("draw", "passages").toArrow().sort_by("draw")
    excess_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["passages"].to_numpy()) > max_passages
    ]
    return (
        (
            bags.where(F.col("draw") < int(excess_hashes[0]))
            if len(excess_hashes)
            else bags
        )
        .toArrow()
        .sort_by("draw")
    )
