"""Byte-pair encoding of words by dynamic programming over their prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own text. So exactly one
of the tokens that end a prefix is compatible with the last token of the preceding text. An automaton with suffix links
(Aho and Corasick, 1975) enumerates the tokens that end each prefix, the compatible one is stored, and backtracking by
token length recovers the sequence. Merges are never applied explicitly, and the running time is linear in word length.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
BYTE_OF_SYMBOL = {byte: byte for byte in _PRINTABLE} | dict(
    zip(count(256), sorted({*range(256)} - {*_PRINTABLE}))
)

# Symbols are byte values. If the vocabulary has an end-of-word suffix, a word's last byte is offset by 256.
_ALPHABET_SIZE = 512
# Encoding is vectorized across words, which does not pay off below this many, so the longest are encoded individually.
_SMALL_BATCH_WORDS = 256


class _IntLookupTable:
    """An integer-to-integer mapping that supports scalar and vectorized lookups."""

    def __init__(self, entries: dict[int, int], missing: int) -> None:
        self.get = entries.get
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), missing])

    def get_all(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class SuffixMatcher:
    """Aho-Corasick automaton. ``longest`` gives a state's longest match and ``shorter`` a token's next shorter one."""

    def __init__(self, tokens: dict[str, int], n_tokens: int) -> None:
        prefixes = sorted(
            {pattern[:end] for pattern in tokens for end in range(len(pattern) + 1)},
            key=len,
        )
        state_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        suffix_links, longest = [0], [0]
        for prefix in prefixes[1:]:
            suffix_links.append(
                next(
                    state_ids[prefix[start:]]
                    for start in count(1)
                    if prefix[start:] in state_ids
                )
            )
            longest.append(tokens.get(prefix, longest[suffix_links[-1]]))
        self._steps = _IntLookupTable(
            {
                state_ids[prefix[:-1]] * _ALPHABET_SIZE
                + ord(prefix[-1]): state_ids[prefix]
                for prefix in prefixes[1:]
            },
            missing=0,
        )
        self._links = np.array(suffix_links)
        self.longest = np.array(longest)
        self.shorter = np.zeros(n_tokens, np.int64)
        self.shorter[list(tokens.values())] = [
            longest[suffix_links[state_ids[pattern]]] for pattern in tokens
        ]

    def advance(self, state: int, symbol: int) -> int:
        while not (next_state := self._steps.get(state * _ALPHABET_SIZE + symbol)):
            state = self._links.item(state)
        return next_state

    def advance_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = self._steps.get_all(
                states * _ALPHABET_SIZE + symbols[pending]
            )
            pending = pending[targets == 0]
            states = self._links[states[targets == 0]]
        return next_states


class MergeVocabulary:
    """A BPE vocabulary with tokens indexed by rank: the base symbols first, then one token per merge."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._end_shift = 256 if suffix else 0
        token_symbols = {
            chr(symbol): chr(byte) for symbol, byte in BYTE_OF_SYMBOL.items()
        }
        token_symbols |= {
            token + suffix: chr(ord(symbol) + self._end_shift)
            for token, symbol in token_symbols.items()
        }
        if not token_symbols.keys() <= vocab.keys():
            raise ValueError("The vocabulary must have a token for every byte.")
        ranks = {token: rank for rank, token in enumerate(token_symbols)}
        self._n_symbols = len(ranks)
        self._n_tokens = len(ranks) + len(model["merges"])
        self._halves = [(0, 0)] * len(ranks)
        self._product = {}
        reachable = [True] * len(ranks)
        for merge in model["merges"]:
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            if first not in ranks or second not in ranks or first + second in ranks:
                raise ValueError(
                    f"The merge {merge!r} does not make a new token of two older ones."
                )
            left, right, token = ranks[first], ranks[second], len(ranks)
            reachable.append(
                reachable[left] and reachable[right] and self.compatible(left, right)
            )
            ranks[first + second], token_symbols[first + second] = (
                token,
                token_symbols[first] + token_symbols[second],
            )
            self._halves.append((left, right))
            self._product[left * self._n_tokens + right] = token

        self._product = _IntLookupTable(self._product, missing=self._n_tokens)
        self._left_half, self._right_half = np.array(self._halves).T.copy()
        self._ids = np.array([vocab[token] for token in ranks], np.int32)
        self._length = np.array([len(symbols) for symbols in token_symbols.values()])
        reachable_tokens = {
            symbols: token
            for token, symbols in enumerate(token_symbols.values())
            if reachable[token]
        }
        self._matcher = SuffixMatcher(reachable_tokens, self._n_tokens)

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs for each word. Words must be non-empty."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        starts, ends = offsets[:-1], offsets[1:]
        symbols = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        ).astype(np.int16)
        symbols[ends - 1] += self._end_shift

        last_tokens = np.empty(len(symbols), np.int64)
        is_token_end = np.zeros(len(symbols), bool)
        is_vectorized = lengths <= (
            np.partition(lengths, -_SMALL_BATCH_WORDS)[-_SMALL_BATCH_WORDS]
            if len(words) >= _SMALL_BATCH_WORDS
            else 0
        )
        self._encode_in_step(
            symbols,
            starts[is_vectorized],
            ends[is_vectorized],
            last_tokens,
            is_token_end,
        )
        for word_slice in map(slice, starts[~is_vectorized], ends[~is_vectorized]):
            self._encode_one(
                symbols[word_slice], last_tokens[word_slice], is_token_end[word_slice]
            )
        token_ends = np.flatnonzero(is_token_end)
        token_offsets = np.searchsorted(token_ends, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, self._ids[last_tokens[token_ends]]
        )

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to exactly those two tokens.

        Merges along their boundary are undone in descending rank order. The pair is incompatible if, at any step, the
        tokens on either side of the boundary would have merged before the merge just undone. Ties go to the left merge.
        """
        get_merge_rank = self._product.get
        halves = self._halves
        n_symbols = self._n_symbols
        n_tokens = rank_limit = self._n_tokens
        while get_merge_rank(left * n_tokens + right, n_tokens) >= rank_limit:
            if left < n_symbols and right < n_symbols:
                return True
            if left > right:
                rank_limit, left = left, halves[left][1]
            else:
                rank_limit, right = right + 1, halves[right][0]
        return False

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized ``compatible``. The same pairs recur across many words, so each distinct pair is checked once."""
        pair_indices, pairs = pd.factorize(left * self._n_tokens + right)
        left, right = np.divmod(pairs, self._n_tokens)
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        rank_limit = self._n_tokens
        while len(pending):
            is_compatible[pending] = still_compatible = (
                self._product.get_all(left * self._n_tokens + right) >= rank_limit
            )
            is_active = still_compatible & (np.maximum(left, right) >= self._n_symbols)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            split_left = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(split_left, self._right_half[left], left)
            right = np.where(split_left, right, self._left_half[right])
        return is_compatible[pair_indices]

    def _encode_one(
        self, symbols: np.ndarray, last_tokens: np.ndarray, is_token_end: np.ndarray
    ) -> None:
        """Store each prefix's last token in ``last_tokens``, then backtrack to mark boundaries in ``is_token_end``."""
        matcher = self._matcher
        token_length = self._length.item
        state = 0
        for pos, symbol in enumerate(symbols.tolist()):
            state = matcher.advance(state, symbol)
            token = matcher.longest.item(state)
            while token_length(token) <= pos and not self.compatible(
                last_tokens.item(pos - token_length(token)), token
            ):
                token = matcher.shorter.item(token)
            last_tokens[pos] = token
        pos = len(symbols) - 1
        while pos >= 0:
            is_token_end[pos] = True
            pos -= token_length(last_tokens.item(pos))

    def _encode_in_step(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
        is_token_end: np.ndarray,
    ) -> None:
        """Vectorized ``_encode_one``. Each iteration processes the same prefix length across all words."""
        matcher = self._matcher
        token_lengths = self._length
        positions = starts
        active_ends = ends
        states = np.zeros_like(starts)
        depth = 0
        while len(positions):
            states = matcher.advance_all(states, symbols[positions])
            pending = positions
            tokens = matcher.longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                has_predecessor = token_lengths[tokens] <= depth
                pending = pending[has_predecessor]
                tokens = tokens[has_predecessor]
                is_incompatible = ~self._all_compatible(
                    last_tokens[pending - token_lengths[tokens]], tokens
                )
                pending = pending[is_incompatible]
                tokens = matcher.shorter[tokens[is_incompatible]]
            is_active = positions + 1 < active_ends
            positions = positions[is_active] + 1
            active_ends = active_ends[is_active]
            states = states[is_active]
            depth = depth + 1
        positions = ends - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - token_lengths[last_tokens[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
