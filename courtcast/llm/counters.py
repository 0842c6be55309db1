"""Task-level token counting for three byte-pair encoding (BPE) tokenizer file formats.

A batch of texts is split into roughly word-sized segments, which are deduplicated and run through the tokenizer's own
preprocessing. `MergeRules` then applies vectorized merges to the distinct pre-tokens, and the resulting token counts
are summed per text. The formats differ only in their preprocessing and in how they rank merge pairs.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from base64 import b64decode
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Split

from courtcast.llm.batches import sizes_to_offsets
from courtcast.llm.merging import MergeRules

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\r\n"))
# UTF-8 lead bytes of visible characters. The four excluded bytes can start non-ASCII whitespace.
_IS_VISIBLE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
# Smallest code points that need two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_PROBE_TEXT = "It's  a\tTest,\n\n12 3 . ! OF\r\nspaces:\nI 'll, \xa0 café é ́x. \n 試 "


class TokenCounter(ABC):
    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must not be null."""
        segments, text_offsets = self._segments(texts)
        segments = segments.dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        pre_token_lists = pa.array(
            map(self._pre_tokens, unique_segments),
            pa.large_list(pa.large_string()),
            size=len(unique_segments),
        )
        pre_tokens = pre_token_lists.values.dictionary_encode()
        tokens_per_segment = _sum_segments(
            self._merged_sizes(pre_tokens.dictionary)[pre_tokens.indices],
            pre_token_lists.offsets.to_numpy(),
        )
        return _sum_segments(tokens_per_segment[segments.indices], text_offsets)

    def _probe_cuts(self, probe: str) -> None:
        segmented_pre_tokens = chain.from_iterable(
            map(
                self._pre_tokens,
                _split_at_offsets(pa.array([probe]), _find_whitespace_run_ends)[
                    0
                ].to_pylist(),
            )
        )
        self._cuts = (
            _find_whitespace_run_ends
            if list(segmented_pre_tokens) == self._pre_tokens(probe)
            else None
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            _split_at_offsets(texts, self._cuts)
            if self._cuts
            else (texts, np.arange(len(texts) + 1))
        )

    @abstractmethod
    def _pre_tokens(self, text: str) -> list[str]: ...

    @abstractmethod
    def _merged_sizes(self, pre_tokens: pa.Array) -> np.ndarray: ...


class MergeListCounter(TokenCounter):
    """Counts as the `tokenizers` library encodes, for the JSON `definition` of a byte-level BPE tokenizer."""

    def __init__(self, definition: str | bytes):
        config = json.loads(definition)
        _require_byte_level_bpe(config)
        model = config["model"]
        # Use the library only for normalization and pre-tokenization.
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rules = MergeRules(model["vocab"], merges)
        # Each byte's token ids in non-final and final position within a pre-token, indexed by code point.
        self._ids = np.zeros((max(map(ord, ByteLevel.alphabet())) + 1, 2), np.int32)
        for char in ByteLevel.alphabet():
            self._ids[ord(char)] = [
                model["vocab"][char + suffix]
                for suffix in ("", model["end_of_word_suffix"] or "")
            ]
        self._probe_cuts(" ".join([_PROBE_TEXT, *special_tokens]))

    def _pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens, with an empty string as the placeholder for each special token."""
        pre_tokens = []
        for part in self._special.split(text):
            pre_tokens += [
                pre_token for pre_token, _ in self._split(self._normalize(part))
            ]
            pre_tokens.append("")
        return pre_tokens[:-1]

    def _merged_sizes(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        code_points = _to_code_points(pre_tokens)
        is_ordinary = lengths > 0
        is_last = np.zeros(len(code_points), np.int8)
        token_counts = np.ones(len(lengths), np.int64)
        is_last[np.cumsum(lengths[is_ordinary]) - 1] = 1
        token_counts[is_ordinary] = self._rules.surviving_symbols(
            self._ids[code_points, is_last], lengths[is_ordinary]
        )
        return token_counts


class RankFileCounter(TokenCounter):
    """Token counter that matches `tiktoken` on ordinary text, given lines of Base64 token and rank, and a split `pattern`."""

    def __init__(self, definition: bytes, pattern: str = SPLIT_PATTERN):
        fields = definition.split()
        ranks = {
            b64decode(token).decode("latin-1"): int(rank)
            for token, rank in zip(fields[0::2], fields[1::2])
        }
        if any(chr(byte) not in ranks for byte in range(256)):
            raise ValueError(
                "Only byte-level BPE can be counted, with a rank for every single byte"
            )
        self._tokens = ranks.keys()
        self._ids = np.array([ranks[chr(byte)] for byte in range(256)], np.int32)
        self._rules = MergeRules.of_ranked_tokens(
            ranks, np.arange(max(ranks.values()) + 1)
        )
        self._split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self._probe_cuts(_PROBE_TEXT)

    def _pre_tokens(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._split(text)]

    def _merged_sizes(self, pre_tokens: pa.Array) -> np.ndarray:
        pre_token_bytes = pre_tokens.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        symbols = self._ids[np.frombuffer(b"".join(pre_token_bytes), np.uint8)]
        token_counts = self._rules.surviving_symbols(
            symbols, pc.binary_length(pre_tokens).to_numpy()
        )
        # A pre-token in the vocabulary counts as one token, even if the merges would not produce it.
        return np.where(
            [
                pre_token.decode("latin-1") in self._tokens
                for pre_token in pre_token_bytes
            ],
            1,
            token_counts,
        )


class SentencePieceCounter(TokenCounter):
    """Token counter that matches `sentencepiece` for BPE models with byte fallback.

    These models do not pre-tokenize, but words can serve as pre-tokens if no piece crosses a word boundary.
    """

    def __init__(self, definition: bytes):
        model = SentencePieceProcessor(model_proto=definition)
        ids = list(range(len(model)))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_to_id = {
            _restore_spaces(model.id_to_piece(piece_id)): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._normalize = model.normalize
        self._unknown = model.unk_id()
        self._rules = MergeRules.of_ranked_tokens(
            piece_to_id, -np.array(model.get_score(ids))
        )
        self._ids = np.full(0x110000, self._unknown, np.int32)
        chars = [piece for piece in piece_to_id if len(piece) == 1]
        self._ids[list(map(ord, chars))] = list(map(piece_to_id.get, chars))
        self._cuts = (
            None
            if any(" " in piece.lstrip(" ") for piece in piece_to_id)
            else _find_space_run_starts
        )
        # The library does not expose the model type, but unsupported models give mismatched counts on their own pieces
        # or on rare characters.
        pieces = list(piece_to_id)
        probes = [
            f"{_PROBE_TEXT}\U0010fffd\U0010fffd",
            *(
                "".join(pieces[start : start + 4])
                for start in range(0, len(piece_to_id), 4)
            ),
        ]
        if self.count(pa.array(probes)).tolist() != [
            len(model.encode(probe)) for probe in probes
        ]:
            raise ValueError(
                "Only BPE models with byte fallback, and without user-defined pieces, can be counted"
            )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalized = [
            _restore_spaces(self._normalize(text)) for text in texts.to_pylist()
        ]
        return super()._segments(pa.array(normalized, pa.large_string()))

    def _pre_tokens(self, text: str) -> list[str]:
        return [text] if text else []

    def _merged_sizes(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        code_points = _to_code_points(pre_tokens)
        symbols = self._ids[code_points]
        extra_bytes = np.where(
            symbols == self._unknown,
            np.searchsorted(_UTF8_WIDTH_THRESHOLDS, code_points, "right"),
            0,
        )
        return self._rules.surviving_symbols(symbols, lengths) + _sum_segments(
            extra_bytes, sizes_to_offsets(lengths)
        )


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
    if (
        model.get("type", "BPE") != "BPE"
        or last_step != "ByteLevel"
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
    ):
        raise ValueError(
            f"Only byte-level BPE can be counted, without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    if any(token[option] for token in config["added_tokens"] for option in options):
        raise ValueError(
            "Only added tokens that are matched exactly as written can be counted"
        )


def _find_whitespace_run_ends(content: np.ndarray) -> np.ndarray:
    """Return the offsets of whitespace bytes that are followed by a visible character."""
    return np.flatnonzero(
        _IS_WHITESPACE[content[:-1]] & _IS_VISIBLE_LEAD_BYTE[content[1:]]
    )


def _find_space_run_starts(content: np.ndarray) -> np.ndarray:
    is_space = content == ord(" ")
    return np.flatnonzero(is_space[1:] > is_space[:-1]) + 1


def _split_at_offsets(
    texts: pa.Array, find_offsets: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the byte offsets from `find_offsets`, without copying the data.

    Return the segments and each text's offsets into the segment array.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[find_offsets(content)] = is_boundary[text_offsets - text_offsets[0]] = (
        True
    )
    segment_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
    segments = pa.Array.from_buffers(
        pa.large_string(),
        len(segment_offsets) - 1,
        [None, pa.py_buffer(segment_offsets), data_buffer],
    )
    return segments, np.searchsorted(segment_offsets, text_offsets)


def _restore_spaces(text: str) -> str:
    return text.replace("▁", " ")


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])
