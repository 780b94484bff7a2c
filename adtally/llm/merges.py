"""A byte-pair encoder that tokenizes a word by backtracking instead of replaying merges.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is *compatible*, meaning the
pair is the encoding of its own text. The encoder therefore takes the longest token at each position, tries shorter
ones while it is incompatible with the previous token, and backtracks when none remain. No position is visited
twice, so the running time is linear in the length of the word.
"""

from __future__ import annotations

import ahocorasick

# Code point offset added to the last symbol of a word, placing it beyond the 256 byte symbols.
_WORD_END = 0x200

# The compatibility cache is cleared at this size, which only affects performance.
_PAIR_CACHE_SIZE = 400_000


class MergeRules:
    """The BPE merge rules of a vocabulary. Tokens are indexed internally by rank: base symbols, then one per merge."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self._marks_end = bool(end_of_word_suffix)
        symbols = {name: name for name in vocabulary if len(name) == 1}
        if end_of_word_suffix:
            symbols |= {
                name + end_of_word_suffix: chr(ord(name) + _WORD_END)
                for name in symbols
            }
        names = [*symbols, *(left + right for left, right in merges)]
        ranks = {name: token for token, name in enumerate(names)}
        if len(ranks) < len(names):
            raise ValueError("two merges make the same token")
        self._n_symbols = len(symbols)
        self._n_tokens = len(names)
        self._ids = [vocabulary[name] for name in names]
        self._halves = [None] * len(symbols) + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {pair: token for token, pair in enumerate(self._halves) if pair}
        self._compatible: dict[int, bool] = {}

        # Skip unreachable tokens, whose characters are always consumed by lower-rank merges first.
        token_texts = dict(enumerate(symbols.values()))
        for (left, right), token in self._merged.items():
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, token)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
        self._sizes = [len(token_texts.get(token, "")) for token in range(len(names))]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, text in token_texts.items():
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()
        self._shorter = [
            self._longest_prefix(token_texts.get(token, "")[:-1])
            for token in range(len(names))
        ]

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of one non-empty, pre-tokenized piece."""
        if self._marks_end:
            piece = piece[:-1] + chr(ord(piece[-1]) + _WORD_END)
        sizes = self._sizes
        prefix_tokens = self._shorter
        length = len(piece)
        longest_match = [0] * length
        for last_index, token in self._matcher.iter(piece):
            longest_match[last_index + 1 - sizes[token]] = token

        tokens, dead_ends, position, token = [], set(), 0, longest_match[0]
        while True:
            end = position + sizes[token]
            if end not in dead_ends and (
                not tokens or self._may_follow(tokens[-1], token)
            ):
                tokens.append(token)
                if end == length:
                    return [self._ids[token] for token in tokens]
                position, token = end, longest_match[end]
            elif prefix_tokens[token] is not None:
                token = prefix_tokens[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= sizes[token]

    def _longest_prefix(self, text: str) -> int | None:
        while text and text not in self._matcher:
            text = text[:-1]
        return self._matcher.get(text) if text else None

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether a token pair is compatible, caching the result."""
        cache_key = left * self._n_tokens + right
        if (is_compatible := self._compatible.get(cache_key)) is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(
                left, right, self._n_tokens
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Undo two tokens' merges to check that no merge ranked below ``rank_limit`` crosses their boundary."""
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < self._n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # On a rank tie the leftmost merge applies first, which is the one crossing the boundary.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
