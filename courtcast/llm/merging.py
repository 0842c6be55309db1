"""Vectorized byte-pair encoding of pre-tokens stored in ragged arrays (after Sennrich et al., ACL 2016).

Each step merges all occurrences of the lowest-ranked pair in every sequence. Sequences with no mergeable pairs left are
dropped, so the cost of a step is proportional to the number of symbols still active.

A long sequence would need one step per applicable rule, so it is periodically split between all adjacent symbols that
no later merge can join. The segments are then processed in parallel, with the same result as the unsplit sequence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

import numpy as np
import pandas as pd

from courtcast.llm.batches import sizes_to_offsets

# Sentinel ranks for a pair with no merge rule, and for a sequence's last symbol, which does not start a pair.
_UNMERGED, _LAST = 2**31 - 2, 2**31 - 1
_LONG_SEQUENCE, _STEPS_PER_CUT = 2048, 16


class MergeRules:
    """A tokenizer's `merges` in priority order, expressed as token ids from its `vocabulary`.

    Merges tie if their output tokens have the same rank in `token_ranks` (indexed by id). Ties apply leftmost first.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        token_ranks: np.ndarray | None = None,
    ):
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left, right, self._made = (
            np.array(list(dict.fromkeys(reversed(rules)))[::-1], np.int32)
            .reshape(-1, 3)
            .T
        )
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        ranks = np.arange(len(left))
        first_use = np.full(max(vocabulary.values()) + 1, _UNMERGED)
        np.minimum.at(first_use, np.append(left, right), np.tile(ranks, 2))
        effective_ranks = ranks if token_ranks is None else token_ranks[self._made]
        self._last_tied = (
            np.searchsorted(effective_ranks, effective_ranks, "right").astype(np.int32)
            - 1
        )
        # If a rule's output feeds a rule of equal or higher priority, that rule must be able to run between occurrences.
        self._one_at_a_time = np.isin(
            self._last_tied, self._last_tied[first_use[self._made] <= self._last_tied]
        )

    @classmethod
    def of_ranked_tokens(
        cls, vocabulary: Mapping[str, int], token_ranks: np.ndarray
    ) -> MergeRules:
        """Derive rules for a tokenizer with no merge list: any adjacent pair that forms a token merges at its rank."""
        sorted_tokens = sorted(
            vocabulary, key=lambda token: token_ranks[vocabulary[token]]
        )
        splits = (
            (token[:i], token[i:])
            for token in sorted_tokens
            for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in vocabulary and right in vocabulary
        ]
        return cls(vocabulary, merges, token_ranks)

    def surviving_symbols(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the token count after merging for each sequence concatenated in `symbols`. None may be empty."""
        counts = sizes.copy()
        active = np.arange(len(sizes))
        symbols = symbols.astype(np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[np.cumsum(sizes) - 1], steps = _LAST, 0
        while len(active):
            if (
                steps := steps + 1
            ) % _STEPS_PER_CUT == 0 and sizes.max() > _LONG_SEQUENCE:
                ranks[:-1][
                    self._joinable.get_indexer(
                        _pack_pair_keys(symbols[:-1], symbols[1:])
                    )
                    < 0
                ] = _LAST
                ends = np.flatnonzero(ranks == _LAST)
                active = active.repeat(sizes)[ends]
                sizes = np.diff(ends, prepend=-1)
            starts = sizes_to_offsets(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            has_merge = min_ranks < _UNMERGED
            min_ranks[has_merge] = self._last_tied[min_ranks[has_merge]]
            rank_cutoffs = np.where(has_merge, min_ranks, -1).repeat(sizes)
            positions, sequence_idx = self._occurrences(
                np.flatnonzero(ranks <= rank_cutoffs), starts, min_ranks
            )
            symbols[positions], ranks[positions] = (
                self._made[ranks[positions]],
                ranks[positions + 1],
            )
            keep_mask = rank_cutoffs >= 0
            is_new = np.zeros(len(symbols), bool)
            keep_mask[positions + 1], is_new[positions] = False, True
            merge_counts = np.bincount(sequence_idx, minlength=len(sizes))
            np.subtract.at(counts, active, merge_counts)
            active = active[has_merge]
            sizes = (sizes - merge_counts)[has_merge]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_idx)
            ranks = ranks.take(keep_idx)
            is_new = is_new.take(keep_idx)
            changed_idx = np.flatnonzero(
                (is_new[:-1] | is_new[1:]) & (ranks[:-1] != _LAST)
            )
            ranks[changed_idx] = self._ranks(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        return counts

    @cached_property
    def _joinable(self) -> pd.Index:
        """Symbol pairs a rule could eventually join, after any merges extending them to the left and right."""
        merged_ids, (left_ids, right_ids) = (
            self._made.tolist(),
            np.array(np.divmod(self._pairs, 1 << 32)).tolist(),
        )
        get_suffixes = _make_boundary_token_lookup(merged_ids, right_ids)
        get_prefixes = _make_boundary_token_lookup(merged_ids, left_ids)
        boundaries = zip(map(get_suffixes, left_ids), map(get_prefixes, right_ids))
        keys = (
            left << 32 | right
            for suffixes, prefixes in boundaries
            for left in suffixes
            for right in prefixes
        )
        return pd.Index(np.fromiter(keys, np.int64)).unique()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rule_idx = self._pairs.get_indexer(_pack_pair_keys(left, right))
        return np.where(rule_idx < 0, _UNMERGED, rule_idx).astype(np.int32)

    def _occurrences(
        self, positions: np.ndarray, starts: np.ndarray, min_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `positions` to merge in this step and their sequence indices.

        Where pairs overlap, every other one is selected, starting from the left.
        """
        run_starts = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        sequence_idx = np.searchsorted(starts, positions, "right") - 1
        is_eligible = (np.diff(sequence_idx, prepend=-1) > 0) | ~self._one_at_a_time[
            min_ranks[sequence_idx]
        ]
        merge_mask = is_eligible & ((positions - run_starts) & 1 == 0)
        return positions[merge_mask], sequence_idx[merge_mask]


def _make_boundary_token_lookup(
    merged_ids: list[int], child_ids: list[int]
) -> Callable[[int], set[int]]:
    """Build a lookup from a token to itself and every subtoken that can occur at one end of it during merging.

    `child_ids` holds each rule's input at that end: the left input for prefixes, the right input for suffixes.
    """
    children = defaultdict(list)
    for token, child in zip(merged_ids, child_ids):
        children[token].append(child)

    @cache
    def get_boundary_tokens(token: int) -> set[int]:
        return {token}.union(*map(get_boundary_tokens, children[token]))

    return get_boundary_tokens


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
