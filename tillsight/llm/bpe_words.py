"""Single-pass byte-pair encoding (BPE) of individual words, without applying the merges one by one.

A token sequence is the BPE of its text if and only if every adjacent pair is the BPE of its own text. Each prefix
of a word therefore has exactly one final token that is compatible with the final token of the preceding prefix.
An Aho-Corasick automaton lists the tokens that are suffixes of each prefix, the compatible one is stored, and
backtracking from the end of the word gives the token ids.
"""

from array import array
from collections.abc import Iterable, Mapping
from functools import lru_cache

# Offset added to a word's last byte to give it a distinct end-of-word symbol.
WORD_END = 256
_BASE_SYMBOL_COUNT = 2 * WORD_END
_PAIR_CACHE_SIZE = 2**17


class WordEncoder:
    """BPE word encoder. ``symbols`` maps single-byte tokens to symbols, and ``merges`` maps merged tokens to pairs.

    Merged token ids follow the single-byte token ids, in merge order.
    """

    def __init__(
        self, symbols: Mapping[int, int], merges: Mapping[int, tuple[int, int]]
    ) -> None:
        self._parts = merges
        self._merged = {pair: token for token, pair in merges.items()}
        sequences = {token: (symbol,) for token, symbol in symbols.items()}
        for token, (left, right) in sorted(merges.items()):
            # A token is only reachable if no earlier merge crosses the boundary between its halves.
            if (
                left in sequences
                and right in sequences
                and self._compatible(left, right, token)
            ):
                sequences[token] = sequences[left] + sequences[right]
        self._build_automaton(
            {sequence: token for token, sequence in sequences.items()}
        )

    def encode(self, words: Iterable[bytes]) -> tuple[array, array]:
        """Return the concatenated token ids of all words and the offsets that delimit each word's ids.

        Results for the prefix shared with the previous word are reused, so sorted input is much faster.
        """
        transitions = self._moves
        failure_links = self._fallbacks
        matches = self._endings
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)
        ids = array("i")
        offsets = array("i", [0])
        prev_stem = b""
        # For each prefix: the automaton state, the last token, and the length of the prefix before that token.
        prefixes = [(0, 0, 0)]
        for word in words:
            stem, length = word[:-1], 0
            for byte, prev_byte in zip(stem, prev_stem):
                if byte != prev_byte:
                    break
                length += 1
            del prefixes[length + 1 :]
            state, prev_stem = prefixes[length][0], stem
            for symbol in (*stem[length:], word[-1] + WORD_END):
                while (
                    transition_key := state * _BASE_SYMBOL_COUNT + symbol
                ) not in transitions:
                    state = failure_links[state]
                state = transitions[transition_key]
                length = length + 1
                for token, size in matches[state]:
                    if size == length or is_compatible(
                        prefixes[length - size][1], token
                    ):
                        prefixes.append((state, token, length - size))
                        break
            reversed_ids = []
            while length:
                _, token, length = prefixes[length]
                reversed_ids.append(token)
            ids.fromlist(reversed_ids[::-1])
            offsets.append(len(ids))
        return ids, offsets

    def _compatible(self, left: int, right: int, limit: int = 2**30 - 1) -> bool:
        """Return True if no merge with a token id below ``limit`` crosses the boundary between the two tokens.

        Undoes their merges in reverse order and checks the pair at the boundary after each step. Ties between
        identical merges go to the leftmost one.
        """
        pair_to_token, merges = self._merged, self._parts
        while pair_to_token.get((left, right), limit) >= limit:
            if left > right:
                if left not in merges:
                    return True
                limit, left = left, merges[left][1]
            elif right in merges:
                limit, right = right + 1, merges[right][0]
            else:
                return True
        return False

    def _build_automaton(self, tokens: Mapping[tuple[int, ...], int]) -> None:
        """Build the Aho-Corasick automaton: one state per token prefix, matching the tokens that are its suffixes."""
        prefixes = {
            sequence[:length]
            for sequence in tokens
            for length in range(len(sequence) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._moves, self._fallbacks, self._endings = {}, [0], [()]
        for prefix, state in list(states.items())[1:]:
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            exact_match = ((tokens[prefix], len(prefix)),) if prefix in tokens else ()
            self._moves[states[prefix[:-1]] * _BASE_SYMBOL_COUNT + prefix[-1]] = state
            self._fallbacks.append(states[suffix])
            self._endings.append(exact_match + self._endings[states[suffix]])
