"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression").

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. A pass replaces not just the
most frequent pair but every occurrence that is more frequent than the two that overlap it, so a shard takes a few
vectorised passes instead of one per rule.
"""

from typing import NamedTuple

import numpy as np

from quotemill.llm.arrays import find_run_boundaries

# Two symbols and a position are packed into one 64-bit sort key.
_POSITION_BITS = 20
_SYMBOL_BITS = 21
MAX_SHARD_TOKENS = 1 << _POSITION_BITS

# A rule is stored as three numbers, so it only saves space with at least four uses.
MIN_USES = 4


class Grammar(NamedTuple):
    """A shard compressed to `sequence`. Terminal symbol i is the token `alphabet[i]`; higher symbols are rules."""

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int = MAX_SHARD_TOKENS) -> np.ndarray:
        """Decode the token ids in [start, stop), using the rule lengths to expand only the symbols in that range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate(
            [np.ones(num_terminals, np.intp), self.rule_lengths], dtype=np.intp
        )
        offsets = np.concatenate([[0], np.cumsum(lengths.take(self.sequence))])
        stop = min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        expanded = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= num_terminals)
            rules = symbols.take(nonterminals).astype(np.intp) - num_terminals
            positions = positions.take(nonterminals)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return self.alphabet.astype(np.uint32).take(
            expanded[start - offsets[first] : stop - offsets[first]]
        )


def compress(
    token_ids: np.ndarray, min_uses: int = MIN_USES, min_gain: float = 0.01
) -> Grammar:
    """Compress a shard into a grammar, stopping once a pass shrinks the sequence by at most the fraction `min_gain`."""
    if len(token_ids) > MAX_SHARD_TOKENS or min_uses < 2:
        raise ValueError(
            f"A shard holds at most {MAX_SHARD_TOKENS} ids, and a rule needs at least two uses"
        )
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(token_ids)
    lefts = [sequence[:0]]
    rights = [sequence[:0]]
    lengths = np.ones(len(alphabet), np.uint32)
    while len(sequence) > 1:
        positions = _find_locally_most_frequent_pairs(sequence, seed=len(lefts))
        positions, counts = _group_positions_by_pair(sequence, positions, min_uses)
        last_positions = positions.take(np.cumsum(counts) - 1)
        lefts.append(sequence.take(last_positions))
        rights.append(sequence.take(last_positions + 1))
        sequence[positions] = np.repeat(
            np.arange(len(lengths), len(lengths) + len(counts), dtype=np.uint32), counts
        )
        lengths = np.concatenate(
            [lengths, lengths.take(lefts[-1]) + lengths.take(rights[-1])]
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        if len(positions) <= min_gain * len(keep_mask):
            break
    return Grammar(
        alphabet,
        np.concatenate(lefts),
        np.concatenate(rights),
        lengths[len(alphabet) :],
        sequence,
    )


def _find_locally_most_frequent_pairs(sequence: np.ndarray, seed: int) -> np.ndarray:
    """Return the start positions of pairs that are more frequent than both overlapping pairs.

    Pairs are counted by hash. A collision only gives a rarer pair priority, and the next pass uses a different seed.
    """
    hashes = sequence[:-1] * np.uint32(0x9E3779B1)
    hashes += sequence[1:] + np.uint32(seed)
    hashes ^= hashes >> 15
    hashes *= np.uint32(0x85EBCA6B)
    buckets = (hashes >> (32 - len(sequence).bit_length())).astype(np.intp)
    priority = np.bincount(buckets).astype(np.uint32).take(buckets) << 11
    # Break ties between pairs by hash, and ties within a run of one symbol by position.
    priority |= hashes & 0x7FE
    priority[::2] |= 1
    is_local_max = np.ones(len(priority), bool)
    is_local_max[:-1] = priority[:-1] > priority[1:]
    is_local_max[1:] &= priority[1:] > priority[:-1]
    return np.flatnonzero(is_local_max)


def _group_positions_by_pair(
    sequence: np.ndarray, positions: np.ndarray, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group `positions` by pair, and return the positions and exact counts of pairs with at least `min_uses` uses."""
    keys = sequence.take(positions).astype(np.int64) << _SYMBOL_BITS | sequence.take(
        positions + 1
    )
    keys = np.sort(keys << _POSITION_BITS | positions)
    counts = np.diff(find_run_boundaries(keys >> _POSITION_BITS))
    is_frequent = counts >= min_uses
    return keys.compress(np.repeat(is_frequent, counts)) & (
        MAX_SHARD_TOKENS - 1
    ), counts.compress(is_frequent)
