"""Compare token counts with each format's reference library. The fuzzed texts and small merge tables are synthetic."""

import base64
import json
import random
import string
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from courtcast.llm import merging, queries
from courtcast.llm.counters import (
    SPLIT_PATTERN,
    MergeListCounter,
    SentencePieceCounter,
    RankFileCounter,
    TokenCounter,
)
from courtcast.llm.merging import MergeRules
from courtcast.llm.token_counts import count_tokens
from tests.llm.samples import make_edge_case_rows
from tests.support.frames import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    settings,
    read_table_rows,
)

CHARACTERS = "aAsleéÉİΣ́\xa0\x85 　\x1c\x0b  \n\r\t.,'!1試😀\0"
TEXT_FRAGMENTS = [
    *CHARACTERS,
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "ing",
    "<s>",
    "<0x41>",
    "▁",
    " " * 9,
]
MERGE_LIST_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

Encode = Callable[[str], list[int]]


@pytest.fixture(
    scope="module",
    params=[*MERGE_LIST_FILES, "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"],
)
def path(request, tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{request.param}"


@pytest.fixture(scope="module")
def both(path) -> tuple[TokenCounter, Encode]:
    definition = Path(path).read_bytes()
    if path.endswith(".model"):
        return (
            SentencePieceCounter(definition),
            SentencePieceProcessor(model_file=path).encode,
        )
    return (
        make_rank_file_tokenizers(definition)
        if path.endswith(".tiktoken")
        else make_merge_list_tokenizers(definition.decode())
    )


@pytest.fixture(params=["whole", "cut at every step"])
def cutting(request, monkeypatch) -> None:
    if request.param != "whole":
        monkeypatch.setattr(merging, "_LONG_SEQUENCE", 0)
        monkeypatch.setattr(merging, "_STEPS_PER_CUT", 1)


def make_merge_list_tokenizers(definition: str) -> tuple[TokenCounter, Encode]:
    tokenizer = Tokenizer.from_str(definition)
    return (
        MergeListCounter(definition),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


def make_rank_file_tokenizers(
    definition: bytes, pattern: str = SPLIT_PATTERN
) -> tuple[TokenCounter, Encode]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, definition.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return RankFileCounter(definition, pattern), encoding.encode_ordinary


def reference_token_counts(encode: Encode, texts: list[str]) -> list[int]:
    return [len(encode(text)) for text in texts]


def assert_token_counts_match(
    tokenizer_pair: tuple[TokenCounter, Encode], texts: list[str]
) -> None:
    counter, encode = tokenizer_pair
    counts = counter.count(pa.array(["not counted", *texts])[1:])
    comparisons = zip(texts, counts, reference_token_counts(encode, texts), strict=True)
    assert not [
        text[:80] for text, actual, expected in comparisons if actual != expected
    ]


@pytest.mark.parametrize("seed", range(40))
def test_counts_match_reference_bpe_for_random_merge_tables(cutting, seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    for _ in range(seed):
        merges.append(
            tuple(rng.choices([token for token in tokens if len(token) < 4], k=2))
        )
        tokens.append("".join(merges[-1]))
    # After shuffling, a merge may outrank the merges that produce its inputs, which never happens in a trained table.
    merges = rng.sample(merges, len(merges)) if seed % 2 else merges
    vocabulary = {
        token: token_id for token_id, token in enumerate(dict.fromkeys(tokens))
    }
    words = [
        "".join(rng.choices("aaabbc"[: rng.randint(1, 6)], k=rng.randint(1, 30)))
        for _ in range(300)
    ]
    symbols = np.array([vocabulary[letter] for letter in "".join(words)])
    lengths = np.array(list(map(len, words)))
    model = BPE(vocabulary, merges)
    actual = MergeRules(vocabulary, merges).surviving_symbols(symbols, lengths)
    assert actual.tolist() == [len(model.tokenize(word)) for word in words]


@pytest.mark.parametrize("seed", range(30))
def test_equal_rank_pairs_merge_left_to_right(cutting, seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        "".join(rng.choices("aab", k=rng.randint(2, 5))).encode()
        for _ in range(2 * seed)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    definition = b"".join(
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    texts = ["".join(rng.choices("aaaabbb-", k=rng.randint(0, 40))) for _ in range(300)]
    assert_token_counts_match(make_rank_file_tokenizers(definition, "[ab]+"), texts)


@trials(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_for_fuzzed_texts(both, texts):
    assert_token_counts_match(both, texts)


def test_splitting_preserves_counts_around_every_bmp_character(both):
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_token_counts_match(
        both, [f"a  {character}\n{character}  b" for character in characters]
    )


def test_counts_match_reference_for_very_long_sequences(both):
    letters = "".join(random.Random(1).choices(string.ascii_letters, k=30_000))
    assert_token_counts_match(
        both,
        [
            letters,
            "a" * 100_001,
            "!" * 50_000,
            "ha" * 40_000,
            "1," * 20_000,
            " " * 30_000 + "x",
        ],
    )


def test_long_sequence_needs_far_fewer_merge_steps_than_distinct_tokens(both):
    letters = "".join(random.Random(2).choices(string.ascii_lowercase, k=100_000))
    original_step = MergeRules._occurrences
    with patch.object(
        MergeRules, "_occurrences", autospec=True, side_effect=original_step
    ) as step_spy:
        assert_token_counts_match(both, [letters])
    assert step_spy.call_count < len(set(both[1](letters))) / 4


def test_split_sensitive_tokenizer_receives_unsplit_texts(tokenizer_dir):
    config = json.loads(
        Path(tokenizer_dir, "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    assert_token_counts_match(
        make_merge_list_tokenizers(json.dumps(config)), ["one\ntwo  three", "", "a\tb"]
    )


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, odd_documents, no_documents, path, both
):
    texts = [text or "" for _, text, _ in make_edge_case_rows()]
    expected = zip(
        [row[0] for row in make_edge_case_rows()],
        [len(text.encode()) for text in texts],
        reference_token_counts(both[1], texts),
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        counts_df = count_tokens(odd_documents, path)
        assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert count_tokens(no_documents, path).isEmpty()


def test_invalid_utf8_counts_as_replacement_character(spark, path, both):
    invalid_df = spark.sql("select 1L as doc_id, string(x'61ff62') as text")
    assert_same_rows(
        count_tokens(invalid_df, path),
        [(1, 3, *reference_token_counts(both[1], ["a\ufffdb"]))],
    )


@pytest.mark.parametrize(
    "change", [{"type": "Unigram"}, {"dropout": 0.1}, {"ignore_merges": True}]
)
@pytest.mark.parametrize("name", MERGE_LIST_FILES)
def test_rejects_unsupported_tokenizer_configs(
    no_documents, tokenizer_dir, tmp_path, name, change
):
    config = json.loads(Path(tokenizer_dir, name).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps({**config, "model": config["model"] | change})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(no_documents, f"{tmp_path}/other.json")


def test_rejects_unknown_formats_and_incomplete_rank_files(no_documents, tmp_path):
    (tmp_path / "short.tiktoken").write_bytes(b"YQ== 0\n")
    for name, message in (
        ("short.tiktoken", "every single byte"),
        ("words.txt", "no tokenizer file"),
    ):
        with pytest.raises(ValueError, match=message):
            count_tokens(no_documents, f"{tmp_path}/{name}")


def test_rejects_non_bpe_sentencepiece_model(tokenizer_dir):
    # Protobuf keeps the last value of a field, so appending these bytes overrides the model type to unigram.
    unigram_model = (
        Path(tokenizer_dir, "piece_bpe_32k.model").read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="Only BPE models"):
        SentencePieceCounter(unigram_model)


def test_query_counts_tokens_for_every_document(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents")
    _, encode = make_merge_list_tokenizers(
        Path(queries.tokenizer_file()).read_text(encoding="utf-8")
    )
    counts = reference_token_counts(encode, [row["text"] for row in rows])
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 2048)
        for row, count in zip(rows, counts)
    ]
    assert_same_rows(queries.token_counts(spark, medium_dir), expected)
    assert max(counts) > 2048
