"""Re-Pair grammar compression of a sequence of token ids (Larsson and Moffat, 2000).

The most frequent adjacent pairs are repeatedly replaced with new symbols. This implementation
replaces many pairs per pass, resolving overlaps in favor of the more frequent pair, so compressing
a shard takes a few vectorized operations instead of one step per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from company_sync.llm.batches import sizes_to_offsets

# Storing a rule (its two child symbols and its length) costs as much as four symbols.
MIN_PAIR_FREQUENCY = 4
FIRST_PASS_RULES = 1024
LOOKUPS_PER_BATCH = 2**16
# Stop when a pass shortens the sequence by no more than this fraction.
MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``len(terminals)`` map to token ids, and the rest map to rows of `rules`."""

    terminals: np.ndarray
    #: The left and right child symbols of each rule.
    rules: np.ndarray
    #: The number of tokens that each rule expands to.
    rule_lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode tokens ``[start, stop)`` from `symbols`, using the rule lengths to skip symbols outside that range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate((np.ones(n_terminals, np.int64), self.rule_lengths))
        left_children, right_children = self.rules.T.astype(np.intp, order="C")
        symbols = symbols.astype(np.intp)
        bounds = sizes_to_offsets(lengths[symbols]) - start
        offsets = bounds[:-1]
        is_partial = start > 0 or bounds[-1] > stop - start
        tokens = np.empty(stop - start, np.uint32)
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(tokens)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            leaves = np.flatnonzero(symbols < n_terminals)
            nonterminals = np.flatnonzero(symbols >= n_terminals)
            tokens[offsets[leaves]] = self.terminals[symbols[leaves]]
            rule_ids = symbols[nonterminals] - n_terminals
            offsets = offsets[nonterminals]
            left = left_children[rule_ids]
            symbols = np.concatenate((left, right_children[rule_ids]))
            offsets = np.concatenate((offsets, offsets + lengths[left]))
        return tokens


def compress(tokens: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress `tokens` and return the grammar and the encoded symbol sequence.

    Symbols are 16-bit, or 32-bit if the distinct tokens alone would use over half of the 16-bit range.
    """
    is_present = np.bincount(tokens) > 0
    terminals = np.flatnonzero(is_present).astype(np.uint32)
    symbol_type = np.uint16 if len(terminals) <= 2**15 else np.uint32
    sequence = (np.cumsum(is_present) - is_present).astype(symbol_type).take(tokens)
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(terminals), np.uint32)

    max_rules = FIRST_PASS_RULES
    while n_free_symbols := np.iinfo(symbol_type).max + 1 - len(lengths):
        prev_length = len(sequence)
        sequence, pairs = _replace_frequent_pairs(
            sequence, len(lengths), min(max_rules, n_free_symbols)
        )
        rules = np.concatenate((rules, pairs))
        lengths = np.concatenate((lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)))
        if prev_length - len(sequence) <= MIN_GAIN * prev_length:
            break
        max_rules *= 2
    return Grammar(terminals, rules, lengths[len(terminals) :]), sequence


def _replace_frequent_pairs(
    sequence: np.ndarray, first_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass. Return the shortened sequence and the new rules, numbered from `first_symbol`."""
    priority = _rank_pairs(sequence, max_rules)
    # All pairs in a run of one symbol have the same priority, so break ties in favor of even positions.
    scores = priority * 2
    scores[::2] += 1
    is_local_max = priority > 0
    is_local_max[1:] &= scores[1:] > scores[:-1]
    is_local_max[:-1] &= scores[:-1] > scores[1:]
    positions = np.flatnonzero(is_local_max)

    pair_ranks = priority[positions].astype(np.intp)
    is_frequent = np.bincount(pair_ranks) >= MIN_PAIR_FREQUENCY
    to_replace = np.flatnonzero(is_frequent[pair_ranks])
    positions = positions[to_replace]
    rule_ids = (np.cumsum(is_frequent) - 1)[pair_ranks[to_replace]]
    rule_positions = np.empty(is_frequent.sum(), np.intp)
    rule_positions[rule_ids] = positions
    pairs = np.column_stack((sequence[rule_positions], sequence[rule_positions + 1]))

    rewritten = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    rewritten[positions] = first_symbol + rule_ids
    keep_mask[positions + 1] = False
    return rewritten.compress(keep_mask), pairs


def _rank_pairs(sequence: np.ndarray, top_k: int) -> np.ndarray:
    """Return each adjacent pair's rank among the `top_k` most frequent pairs (1 is the rarest), or 0 if unranked."""
    key_type = np.dtype(f"u{2 * sequence.itemsize}")
    keys = sequence[:-1].astype(key_type) << 8 * sequence.itemsize | sequence[1:]
    pairs, counts = np.unique(keys, return_counts=True)
    frequent = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    top_pairs = pairs[frequent[np.argsort(counts[frequent], kind="stable")[-top_k:]]]

    # A hash table without probing needs two array reads per lookup. Pairs evicted by a collision wait for a later pass.
    key_bits = 8 * key_type.itemsize
    slot_bits = len(top_pairs).bit_length() + 4
    multiplier = key_type.type((0x9E3779B97F4A7C15 >> 64 - key_bits) | 1)
    table = np.zeros(2**slot_bits, np.int32)
    np.maximum.at(
        table,
        top_pairs * multiplier >> key_bits - slot_bits,
        np.arange(1, len(top_pairs) + 1, dtype=np.int32),
    )
    priority = np.empty(len(keys), np.int32)
    pair_by_rank = np.insert(top_pairs, 0, 0)
    for start in range(0, len(keys), LOOKUPS_PER_BATCH):
        batch_keys = keys[start : start + LOOKUPS_PER_BATCH]
        rank = table.take(
            (batch_keys * multiplier >> key_bits - slot_bits).astype(np.intp)
        )
        priority[start : start + LOOKUPS_PER_BATCH] = rank * (
            pair_by_rank.take(rank) == batch_keys
        )
    return priority
