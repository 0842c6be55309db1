import math
import random
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from courtcast.llm import hidden_markov, queries
from courtcast.llm.batches import sizes_to_offsets
from courtcast.llm.hidden_markov import HiddenMarkovModel
from courtcast.llm.language_model import WEIGHT_DTYPE, LanguageModel, ModelSettings
from courtcast.llm.word_shards import END_WORD, UNSEEN_WORD
from tests.llm.samples import (
    ascii_lower,
    documents,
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

SEQUENCES = [[2], [0, 1, 3, 3, 1], [1, 0], [3, 3, 2, 0, 1]]
PACKED = np.concatenate(SEQUENCES), sizes_to_offsets(
    np.array(list(map(len, SEQUENCES)))
)


@pytest.fixture(scope="module")
def chain():
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def reference_path_probabilities(
    hmm: HiddenMarkovModel, sequence: list[int]
) -> dict[tuple, float]:
    return {
        path: hmm.start[path[0]]
        * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(hmm.emission[symbol_state] for symbol_state in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def reference_unigram_scores(
    train_texts: list[str | None], eval_rows: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    rows = []
    total = counts.total()
    for doc_id, text, *_ in eval_rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return rows


@pytest.fixture(params=[1, 2, 100], ids="spans of {}".format)
def any_span(request, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_SPAN_STEPS", request.param)


def test_peak_memory_does_not_grow_with_sequence_length(chain, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_SPAN_STEPS", 200)

    def measure_peak_bytes(length: int) -> int:
        symbols = np.arange(length) % 4
        tracemalloc.start()
        chain.count_into(
            HiddenMarkovModel(*map(np.zeros_like, chain)),
            symbols,
            np.array([0, length]),
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    # Warm up, since the first call also allocates interpreter caches.
    measure_peak_bytes(400)
    assert measure_peak_bytes(4000) < 1.2 * measure_peak_bytes(400)


def unpack_model(
    model: LanguageModel,
) -> tuple[dict[str, int], np.ndarray, HiddenMarkovModel]:
    """Return the model's word-to-index mapping (sorted by word), weight matrix and normalised HMM."""
    weights_by_word = {}
    for shard in model.vocabulary.collect():
        weights_by_word.update(
            zip(
                shard.words.split(" "),
                np.frombuffer(shard.weights, WEIGHT_DTYPE).reshape(shard.size, -1),
            )
        )
    word_to_index = {word: index for index, word in enumerate(sorted(weights_by_word))}
    weights = np.array([weights_by_word[word] for word in word_to_index])
    return word_to_index, weights, model.totals.normalised(weights, len(word_to_index))


def test_large_vocabulary_has_per_word_emission_probabilities(spark):
    texts = [
        " ".join(f"w{word}" for word in range(start, start + 700))
        for start in range(0, 70_000, 700)
    ]
    model = LanguageModel.fit(
        documents(spark, enumerate(texts)), ModelSettings(3, 1, block_bytes=20_000)
    )
    (word_to_index, _, (start, transition, emission)), expected = (
        unpack_model(model),
        [],
    )
    assert len(word_to_index) == 70_002 and len(np.unique(emission, axis=0)) > 69_900
    assert emission.sum(axis=0) == pytest.approx(1, abs=1e-9)
    texts += ["w3 never seen w69999", ""]
    for doc_id, text in enumerate(texts):
        state_probs, log_likelihood = start, 0.0
        for word in [*text.split(), END_WORD]:
            joint = (
                state_probs
                * emission[word_to_index.get(word, word_to_index[UNSEEN_WORD])]
            )
            state_probs = joint / joint.sum() @ transition
            log_likelihood = log_likelihood + math.log10(joint.sum())
        expected.append((doc_id, log_likelihood))
    assert_same_rows(
        model.score(documents(spark, enumerate(texts))).select("doc_id", "score"),
        expected,
    )


def test_likelihood_equals_sum_over_all_paths(chain, any_span):
    expected = [
        math.log10(sum(reference_path_probabilities(chain, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert chain.log10_likelihoods(*PACKED) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration(chain, any_span):
    expected = HiddenMarkovModel(*map(np.zeros_like, chain))
    for sequence in SEQUENCES:
        path_probs = reference_path_probabilities(chain, sequence)
        for path, probability in path_probs.items():
            posterior = probability / sum(path_probs.values())
            expected.start[path[0]] += posterior
            for matrix, indices in (
                (expected.transition, pairwise(path)),
                (expected.emission, zip(sequence, path)),
            ):
                for index in indices:
                    matrix[index] += posterior
    actual = HiddenMarkovModel(*map(np.zeros_like, chain))
    chain.count_into(actual, *PACKED)
    assert np.vstack(actual) == pytest.approx(np.vstack(expected))


@pytest.mark.parametrize("block_bytes", [1, 8 << 20])
def test_single_state_matches_unigram_model_for_any_block_size(
    spark, odd_documents, block_bytes
):
    train_rows = make_edge_case_rows()[::2]
    model = LanguageModel.fit(
        documents(spark, train_rows), ModelSettings(1, 1, block_bytes)
    )
    expected = reference_unigram_scores(
        [row[1] for row in train_rows], make_edge_case_rows()
    )
    assert_same_rows(model.score(odd_documents), [(*row, row[-1]) for row in expected])


def test_training_matches_unsharded_baum_welch(spark):
    texts = [generate_text(1, 3000), generate_text(2, 10), "", generate_text(3, 700)]
    model_settings = ModelSettings(3, 2, block_bytes=1000)
    train_df = documents(spark, enumerate(texts))
    word_to_index, _, expected = unpack_model(
        LanguageModel.fit(train_df, replace(model_settings, iterations=0))
    )
    for _ in range(model_settings.iterations):
        counts = HiddenMarkovModel(*map(np.zeros_like, expected))
        for text in texts:
            symbols = np.array(
                [
                    word_to_index[word]
                    for word in [*words_of(ascii_lower(text)), END_WORD]
                ]
            )
            expected.count_into(counts, symbols, np.array([0, len(symbols)]))
        assert (counts.start.sum(), counts.transition.sum()) == pytest.approx((4, 3710))
        expected = counts.normalised(counts.emission, len(word_to_index))
    assert np.vstack(
        unpack_model(LanguageModel.fit(train_df, model_settings))[2]
    ) == pytest.approx(np.vstack(expected), rel=1e-5)


def test_states_learn_languages_regardless_of_partitioning(spark):
    languages = [["ba", "do", "ki"], ["zu", "xe", "wy"]]
    train_df = documents(
        spark, [(n, generate_text(n, 80, languages[n % 2])) for n in range(60)]
    )
    ordered_text = (
        f"{generate_text(100, 50, languages[0])} {generate_text(101, 50, languages[1])}"
    )
    shuffled_text = " ".join(random.Random(1).sample(ordered_text.split(), 100))
    test_df = documents(spark, [(1, ordered_text), (2, shuffled_text)])
    model_settings = ModelSettings(states=3)
    scores = (
        LanguageModel.fit(train_df.coalesce(1), model_settings)
        .score(test_df)
        .orderBy("doc_id")
        .collect()
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        repartitioned_scores = (
            LanguageModel.fit(train_df.repartition(5), model_settings)
            .score(test_df)
            .orderBy("doc_id")
            .collect()
        )
    assert np.array(repartitioned_scores) == pytest.approx(np.array(scores))
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score - 10 > scores[0].base_score > scores[1].score + 10


def test_scores_are_finite_with_empty_training_set(odd_documents, no_documents):
    model = LanguageModel.fit(no_documents, ModelSettings(iterations=1))
    scores = model.score(odd_documents).collect()
    assert_same_rows(
        [row[:-1] for row in scores],
        reference_unigram_scores([], make_edge_case_rows()),
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    assert model.score(no_documents).isEmpty()


def test_query_outperforms_unigram_model_on_held_out_documents(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores_df = queries.language_model_scores(spark, medium_dir)
    expected = reference_unigram_scores(
        [text for doc_id, text in rows if doc_id not in held_out_ids], rows
    )
    assert_same_rows(scores_df.drop("held_out", "score"), expected)
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert set(held_out_pdf["doc_id"]) == held_out_ids
    assert (held_out_pdf["score"] > held_out_pdf["base_score"]).mean() > 0.85
