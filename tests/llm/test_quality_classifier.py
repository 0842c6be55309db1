import math
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from courtcast.llm import quality_classifier, queries
from courtcast.llm.attention import GatedAttention
from courtcast.llm.corpus import labelled_sample
from courtcast.llm.quality_classifier import (
    NUM_FEATURES,
    ClassifierSettings,
    QualityClassifier,
    encode_passages,
)
from tests.llm.samples import (
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support.frames import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    settings,
    read_table_rows,
)

NUM_PASSAGES = 12


def make_text_with_corrupt_passage(seed: int, corrupt_index: int | None) -> str:
    """Generate a text of 12 passages, corrupting the one at `corrupt_index` unless it is None."""
    passages = [
        generate_text(NUM_PASSAGES * seed + index, 64) for index in range(NUM_PASSAGES)
    ]
    return " ".join(
        text.replace(" ", "$$ ") if index == corrupt_index else text
        for index, text in enumerate(passages)
    )


def reference_passage_features(words: list[str]) -> np.ndarray:
    def compute_frequencies(values: list[int], num_buckets: int) -> list[float]:
        counts = Counter(values)
        return [counts[bucket] / max(len(values), 1) for bucket in range(num_buckets)]

    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        *string.punctuation,
    ]
    class_by_byte = {
        ord(char): class_id
        for class_id, chars in enumerate(char_classes, 1)
        for char in chars
    }
    repeat_counts = sum(left == right for left, right in pairwise(words)), len(
        words
    ) - len(set(words))
    return np.sqrt(
        [
            *compute_frequencies(
                [class_by_byte.get(byte, 0) for byte in "".join(words).encode()],
                len(char_classes) + 1,
            ),
            *compute_frequencies(
                [min(len(word.encode()), 16) - 1 for word in words], 16
            ),
            *compute_frequencies(
                [
                    zlib.crc32("".join(char.lower()[0] for char in word).encode()) % 64
                    for word in words
                ],
                64,
            ),
            *(count / max(len(words), 1) for count in repeat_counts),
            len(words) / 64,
        ]
    )


def reference_score(text: str | None, model: QualityClassifier) -> float:
    words, net = words_of(text), model.network
    passages = [[] for _ in range(max(math.ceil(len(words) / 64), 1))]
    for index, word in enumerate(words):
        passages[index * len(passages) // len(words)].append(word)
    encoded = [
        np.tanh(
            (reference_passage_features(passage) - model.centre) @ net.encoder
            + net.encoder_bias
        )
        for passage in passages
    ]
    weights = [
        math.exp(np.tanh(h @ net.content) / (1 + np.exp(-h @ net.gate)) @ net.attention)
        for h in encoded
    ]
    return 1 / (
        1
        + math.exp(
            -np.average(encoded, axis=0, weights=weights) @ net.output
            - net.output_bias[0]
        )
    )


def test_edge_case_scores_match_reference(odd_documents):
    rng = np.random.default_rng(2)
    network = GatedAttention(
        *(
            rng.normal(size=param.shape)
            for param in GatedAttention.initial(NUM_FEATURES, 3, rng)
        )
    )
    model = QualityClassifier(network, rng.random(NUM_FEATURES) / 10, passage_words=64)
    expected = [
        (doc_id, reference_score(text, model))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(model.score(odd_documents).drop("attention"), expected, 1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttention(
        *(rng.normal(size=param.shape) for param in GatedAttention.initial(4, 3, rng))
    )
    features = rng.normal(size=(7, 4))
    offsets = np.array([0, 1, 4, 7])
    targets = np.array([1.0, 0.0, 0.5])

    def compute_loss() -> float:
        score = network.forward(features, offsets).score
        return -np.mean(targets * np.log(score) + (1 - targets) * np.log(1 - score))

    for weights, gradient in zip(
        network, network.gradients(features, offsets, targets)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_batch_encoding_matches_single_text_encoding():
    texts = [text or "" for _, text, _ in make_edge_case_rows()]
    features, offsets = encode_passages(pa.array(texts), 64)
    assert features.shape == (offsets[-1], NUM_FEATURES)
    for text, text_features in zip(texts, np.split(features, offsets[1:-1])):
        assert np.array_equal(text_features, encode_passages(pa.array([text]), 64)[0])


def test_attention_locates_corrupt_passage_from_document_labels(spark):
    corrupt_indices = {n: n % NUM_PASSAGES if n % 5 < 2 else None for n in range(260)}
    docs_df = documents(
        spark,
        [
            (n, make_text_with_corrupt_passage(n, index))
            for n, index in corrupt_indices.items()
        ],
    )
    classifier = QualityClassifier.fit(
        docs_df,
        labels(spark, [(n, int(corrupt_indices[n] is None)) for n in range(200)]),
    )
    for doc_id, score, attention in classifier.score(
        docs_df.where("doc_id >= 200")
    ).collect():
        assert (len(attention), sum(attention)) == (NUM_PASSAGES, pytest.approx(1))
        assert (
            score > 0.9
            if corrupt_indices[doc_id] is None
            else score < 0.1 and np.argmax(attention) == corrupt_indices[doc_id]
        )


def test_edge_case_scores_are_independent_of_partitioning(spark, odd_documents):
    labels_df = labels(
        spark,
        [
            (0, 0),
            (1, 0),
            (5, 1),
            (5, 0),
            (13, None),
            (None, 1),
            (14, 1),
            (99, 1),
            (99, 1),
        ],
    )
    classifier_settings = ClassifierSettings(steps=30)
    scores = (
        QualityClassifier.fit(odd_documents, labels_df, classifier_settings)
        .score(odd_documents)
        .drop("attention")
        .collect()
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        repartitioned_df = odd_documents.repartition(5)
        assert_same_rows(
            QualityClassifier.fit(repartitioned_df, labels_df, classifier_settings)
            .score(repartitioned_df)
            .drop("attention"),
            scores,
        )


def test_scores_are_one_half_without_labels(spark, odd_documents, no_documents):
    classifier = QualityClassifier.fit(odd_documents, labels(spark, []))
    assert_same_rows(
        classifier.score(odd_documents).select("score").distinct(), [(0.5,)]
    )
    assert classifier.score(no_documents).isEmpty()


def test_training_sample_respects_passage_limit(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 64 * (3 if n else 50))) for n in range(30)]
    )
    sample_df = labelled_sample(
        docs_df, labels(spark, [(n, n % 2) for n in range(30)]), 30
    )
    bags = quality_classifier._build_training_bags(
        sample_df, ClassifierSettings(sample_passages=20)
    )
    assert bags["passages"].to_pylist() == [3] * 6


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    scores = queries.quality_scores(spark, medium_dir).collect()
    assert len(scores) == len(read_table_rows(medium_dir, "documents"))
    for doc_id, held_out, score, predicted in scores:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if row.held_out and true_labels.get(row[0]) == label
                ]
            )
            > 0.85
        )
