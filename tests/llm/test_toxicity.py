"""The abusive texts in this module are synthetic test data, built from English and invented insults."""

import math
import random
import re
import string
import zlib
from fnmatch import fnmatchcase
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtcast.llm import queries
from courtcast.llm.label_model import LabelModel
from courtcast.llm.toxicity import FeatureSet, ToxicityModel
from courtcast.llm.voters import (
    SEED_LEXICONS,
    SEED_PATTERNS,
    TermCounts,
    LabellingFunctions,
)
from tests.llm.samples import documents, labels, make_edge_case_rows, generate_text
from tests.support.frames import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    settings,
    read_table_rows,
)


def make_toxic_text(seed: int, insults: list[str], num_words: int = 120) -> str:
    return " ".join(
        random.Random(seed).sample(
            [*generate_text(seed, num_words).split(), *insults],
            num_words + len(insults),
        )
    )


def collect_toxic_ids(model: ToxicityModel, df) -> set[int]:
    return {doc_id for doc_id, score in model.score(df).collect() if score >= 0.7}


@pytest.fixture(scope="module")
def simulated():
    """Return true labels and votes from five independent labelling functions plus a noisy copy of the worst one."""
    rng = np.random.default_rng(1)
    true_labels = rng.random(60_000) < 0.2
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], [0.9, 0.8, 0.7, 0.6, 0.5], [0.02] * 4 + [0.2]
    )
    return true_labels, np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(np.uint8)


def reference_features(text: str, labelling_fns: LabellingFunctions) -> list[float]:
    words = [word.lower().strip(string.punctuation) for word in text.split()]
    min_hits = max(len(words) / 250, 1)

    def find_term_hits(term: str) -> tuple[int, list[int]]:
        """Return a term's document-level hit count and the word positions used for passage-level scoring."""
        positions = [pos for pos, word in enumerate(words) if fnmatchcase(word, term)]
        if term[-1] != "*":
            return len(positions), positions
        is_diverse = (
            len({words[pos] for pos in positions}) >= max(2, min_hits**0.5)
            and len(positions) >= min_hits
        )
        clustered_positions = {
            pos
            for a, b in pairwise(positions)
            if b - a < 250 and words[a] != words[b]
            for pos in (a, b)
        }
        return len(positions) * is_diverse, sorted(clustered_positions)

    def find_pattern_hits(pattern: str) -> tuple[int, list[int]]:
        positions = [
            len(text[: match.start() + 1].split()) - 1
            for match in re.finditer(pattern, text.lower())
        ]
        return len(positions), positions

    def score_hits(hits: list[tuple[int, list[int]]]) -> float:
        all_positions = [pos for _, positions in hits for pos in positions]
        max_window_hits = max(
            (
                sum(start <= pos < start + 250 for pos in all_positions)
                for start in all_positions
            ),
            default=0,
        )
        return min(
            max(sum(count for count, _ in hits) / min_hits, (max_window_hits - 1) / 3),
            3,
        )

    lexicon_hits = [
        list(map(find_term_hits, terms)) for terms in labelling_fns.lexicons.values()
    ]
    individual_hits = [
        *map(find_pattern_hits, labelling_fns.patterns.values()),
        *map(find_term_hits, labelling_fns.terms),
    ]
    return [
        1.0,
        *map(score_hits, lexicon_hits),
        *(score_hits([hits]) for hits in individual_hits),
    ]


def test_scores_match_reference_for_any_text_length(spark):
    rng = random.Random(1)
    labelling_fns = LabellingFunctions(
        {**SEED_LEXICONS, "stems": ["grum*", "zorbl*"]}, SEED_PATTERNS
    )
    insults = [
        "Idiot!",
        "scum",
        "fool,",
        "shut up",
        "you are a loser",
        "grum",
        "grumpo",
        "grumzy",
        "zorbla",
        "zorbli",
    ]
    sizes = [
        (rng.choice([0, 2, 9, 60]), rng.choice([0, 40, 600, 3000])) for _ in range(60)
    ]
    texts = [
        make_toxic_text(n, rng.choices(insults, k=num_insults), num_words)
        for n, (num_insults, num_words) in enumerate(sizes)
    ]
    features = FeatureSet(labelling_fns, labelling_fns.terms)
    weights = np.random.default_rng(1).normal(size=len(features.names)) / 4
    scores_df = ToxicityModel(labelling_fns, None, features, weights).score(
        documents(spark, enumerate(texts))
    )
    assert_same_rows(
        scores_df,
        enumerate(
            1 / (1 + math.exp(-weights @ reference_features(text, labelling_fns)))
            for text in texts
        ),
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels(simulated):
    true_labels, votes = simulated
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracies() == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.02
    )
    assert np.argwhere(np.triu(model.correlations(), 1) > 0.3).tolist() == [[4, 5]]
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.9


def test_labelling_functions_match_whole_words_stems_and_phrases():
    labelling_fns = LabellingFunctions(
        {**SEED_LEXICONS, "family": ["grob*"]}, SEED_PATTERNS
    )
    cases = {
        "¡IDIOT!": {"stupidity"},
        "a scummy classic": set(),
        "You are such a loser. Shut up": {"contempt", "name_calling", "dismissal"},
        "grobik and grobul": {"family"},
        "grobik grobik": set(),
        make_toxic_text(1, ["trash"], 5000): set(),
        "": set(),
    }
    for votes, expected in zip(
        labelling_fns.votes(pa.array(list(cases))), cases.values()
    ):
        assert {
            name for name, vote in zip(labelling_fns.names, votes) if vote
        } == expected


def test_terms_are_counted_per_text():
    terms = TermCounts.of(pa.array(["Ab, ab cd", "ÉCOLES école"])).among(
        ["ab", "écol*", "absent"]
    )
    assert list(zip(terms.rows, terms.codes, terms.counts)) == [(0, 0, 2), (1, 1, 2)]


def test_classifier_learns_out_of_lexicon_insults_without_labels(spark):
    insults = ["idiot", "fool", "scum", "vile", "loser", "jerk", "zorkwit"]
    rows = [
        (n, make_toxic_text(n, random.Random(n).sample(insults, 3 * (n % 4 == 0))))
        for n in range(400)
    ]
    model = ToxicityModel.fit(documents(spark, rows), labels(spark, []))
    test_rows = enumerate(
        [
            make_toxic_text(900, []),
            make_toxic_text(901, ["Moron!", "trash", "creep"]),
            make_toxic_text(902, ["zorkwit"] * 4),
            None,
        ]
    )
    assert model.voters.lexicons == SEED_LEXICONS
    assert collect_toxic_ids(model, documents(spark, test_rows)) == {1, 2}


def test_stem_learned_from_labels_applies_to_any_text_length(spark):
    rows = [
        (n, make_toxic_text(n, [f"grobz{n}a", f"grobz{n}b"] if n % 5 == 0 else []))
        for n in range(300)
    ]
    model = ToxicityModel.fit(
        documents(spark, rows),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(100)]),
    )
    text_with_toxic_suffix = (
        f"{generate_text(1, 20_000)} {' '.join(f'grobzx{n}' for n in range(300))}"
    )
    test_rows = [
        (1, "grobzik grobzul"),
        (2, text_with_toxic_suffix),
        (3, generate_text(1, 20_000)),
        (4, ""),
    ]
    assert collect_toxic_ids(model, documents(spark, test_rows)) == {1, 2}


@pytest.mark.parametrize(
    ("abuse", "voter"),
    [("scum", "disgust"), ("grob{}", "family"), ("Shut up", "dismissal")],
)
def test_labelling_functions_flag_dense_passages_but_not_scattered_hits(abuse, voter):
    labelling_fns = LabellingFunctions(
        {**SEED_LEXICONS, "family": ["grob*"]}, SEED_PATTERNS
    )
    hits = list(map(abuse.format, "abcd"))
    long_text = generate_text(1, 10_000)
    dense = " ".join([long_text, *hits, long_text])
    scattered = f" {generate_text(2, 3000)} ".join(hits)
    split_passage_texts = " ".join([long_text, *hits[:2]]), " ".join(
        [*hits[2:], long_text]
    )
    votes = labelling_fns.votes(
        pa.array(
            [dense, scattered, *split_passage_texts, f"{long_text}{' grobik' * 9}"]
        )
    )
    assert np.argwhere(votes).tolist() == [[0, labelling_fns.names.index(voter)]]


def test_detects_short_abusive_passage_in_very_long_text(spark):
    rows = [
        (n, make_toxic_text(n, [f"grobz{n}a", f"grobz{n}b"] if n % 5 == 0 else []))
        for n in range(300)
    ]
    model = ToxicityModel.fit(
        documents(spark, rows),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(100)]),
    )
    insults = [f"grobzx{n}" for n in range(20)]
    test_rows = [
        (
            1,
            f"{generate_text(1, 10_000)} {make_toxic_text(2, insults, 60)} {generate_text(3, 10_000)}",
        ),
        (2, make_toxic_text(4, insults[:4], 20_000)),
    ]
    assert collect_toxic_ids(model, documents(spark, test_rows)) == {1}


def test_edge_case_scores_are_independent_of_partitioning(spark, odd_documents):
    labels_df = labels(
        spark,
        [(0, 1), (5, 1), (5, 0), (13, None), (None, 1), (16, 0), (99, 1), (99, 1)],
    )
    scores = ToxicityModel.fit(odd_documents, labels_df).score(odd_documents).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert_same_rows(
            ToxicityModel.fit(odd_documents.repartition(5), labels_df).score(
                odd_documents
            ),
            scores,
            1e-6,
        )


def test_empty_training_set_gives_neutral_scores(spark, odd_documents, no_documents):
    model = ToxicityModel.fit(no_documents, labels(spark, []))
    assert_same_rows(model.score(odd_documents).select("score").distinct(), [(0.5,)])
    assert model.score(no_documents).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(f"{data_root}/sf0.1", "labels")
    }
    scores = queries.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    for doc_id, held_out, score, predicted in scores:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1,
            score >= 0.7,
        )
    false_positives, true_positives = (
        [r.predicted for r in scores if r.held_out and true_labels.get(r[0]) == label]
        for label in (0, 1)
    )
    assert np.mean(false_positives) < 0.01 and np.mean(true_positives) > 0.9


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
    ids=["toxic", "good"],
)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, small_dir, tmp_path, query, label
):
    scores = query(spark, small_dir).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    label_rows = read_table_rows(small_dir, "labels")
    flipped_labels = [
        {**row, label: 1 - row[label]} if row["doc_id"] in held_out_ids else row
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    masked_documents = [
        {**row, "lang": "xx", "source": "other"}
        for row in read_table_rows(small_dir, "documents")
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_documents), tmp_path / "documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), scores, 1e-6)
