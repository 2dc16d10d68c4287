"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions emit token counts.

This relies on one property of BPE: splitting a text at any token boundary and tokenizing each side separately gives
the same tokens. However a text continues, its tokenization therefore starts with that of a candidate prefix: either
the whole text, or a prefix whose remainder is the start of a vocabulary piece. Tokens common to all candidate prefixes
are final, and the characters after them are pending.

The full automaton would have many millions of transitions, of which any corpus uses only a few. Transitions are
therefore compiled lazily and cached in a lookup table.
"""

import math
from itertools import pairwise

import numpy as np

from shoptide.llm.vocabulary import SPACE_MARK, MergeRules

# The space marker is normalized to a space, so it can be reused as the end-of-text marker.
END = SPACE_MARK

_MOST_TRANSITIONS = 1_000_000
_CHARACTER_BITS = 21
_COUNT_BITS = 16
_LENGTH_BITS = 9
_FIBONACCI = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """A BPE transducer. States are integers whose low bits hold the pending character count. The initial state is 0."""

    def __init__(self, rules: MergeRules):
        self._scores = rules.scores
        self._lead = " " if rules.leading_space else ""
        self._openings = {
            piece[:length] for piece in rules.scores for length in range(len(piece))
        } | {""}
        self._joints = {
            left + right for piece in rules.scores for left, right in pairwise(piece)
        }
        self._start_afresh()

    def normalized(self, text: str) -> str:
        """Replace space markers with spaces and add the model's leading space, if any. Empty text stays empty."""
        return self._lead + text.replace(SPACE_MARK, " ") if text else ""

    def context(self, text: str, place: int) -> str:
        """Return the characters that may be pending at offset ``place``, back to the last bigram found in no piece."""
        start = max(place - 1, 0)
        while (
            start > max(place - (1 << _LENGTH_BITS), 0)
            and text[start - 1 : start + 1] in self._joints
        ):
            start -= 1
        return text[start:place]

    def trim(self) -> None:
        """Clear the transition cache if it exceeds the size limit. Clearing invalidates every state except 0."""
        if self._table.size > _MOST_TRANSITIONS:
            self._start_afresh()

    @staticmethod
    def unfinished(states: np.ndarray) -> np.ndarray:
        return states & ((1 << _LENGTH_BITS) - 1)

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one character and return the next states and emitted token counts."""
        keys = states << _CHARACTER_BITS | code_points
        transitions = self._table.get(keys)
        cache_misses = np.flatnonzero(transitions < 0)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(*divmod(key, 1 << _CHARACTER_BITS))
                    for key in new_keys.tolist()
                ]
            )
            self._table.add(new_keys, compiled)
            transitions[cache_misses] = compiled[inverse]
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def _start_afresh(self) -> None:
        self._table, self._numbers = _IntHashTable(), {"": 0}
        # Per state: the pending text, and the length of the last token in each of its prefixes.
        self._texts, self._last_tokens = [""], [b""]

    def _compile(self, state: int, code_point: int) -> int:
        text, last_token_lengths = (
            self._texts[state >> _LENGTH_BITS],
            self._last_tokens[state >> _LENGTH_BITS],
        )
        if code_point == ord(END):
            return self._tokens_before(len(text), text, last_token_lengths)
        text += chr(code_point)
        last_token_lengths += bytes([len(self._merged(text)[-1])])

        # Backtrack from the candidate prefixes, one token at a time, to their last common boundary.
        boundaries = {
            length for length in range(len(text) + 1) if text[length:] in self._openings
        }
        while len(boundaries) > 1:
            boundaries.remove(rightmost := max(boundaries))
            boundaries.add(rightmost - last_token_lengths[rightmost - 1])
        boundary = boundaries.pop()

        pending = text[boundary:]
        if len(pending) >> _LENGTH_BITS:
            raise ValueError(
                f"these merge rules leave over {len(pending) - 1} characters undecided"
            )
        state_id = self._numbers.setdefault(pending, len(self._texts))
        if state_id == len(self._texts):
            self._texts.append(pending)
            self._last_tokens.append(last_token_lengths[boundary:])
        return (
            state_id << _LENGTH_BITS | len(pending)
        ) << _COUNT_BITS | self._tokens_before(boundary, text, last_token_lengths)

    def _tokens_before(self, end: int, text: str, last: bytes) -> int:
        count = 0
        while end:
            token = text[end - last[end - 1] : end]
            count += 1 if token in self._scores else len(token.encode())
            end -= len(token)
        return count

    def _merged(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair until no merge applies. Ties go to the leftmost pair."""
        get_score = self._scores.get
        no_merge = -math.inf
        tokens = list(text)
        pair_scores = [
            get_score(left + right, no_merge) for left, right in pairwise(tokens)
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            idx = pair_scores.index(best_score)
            tokens[idx] += tokens.pop(idx + 1)
            del pair_scores[idx]
            if idx:
                pair_scores[idx - 1] = get_score(
                    tokens[idx - 1] + tokens[idx], no_merge
                )
            if idx < len(pair_scores):
                pair_scores[idx] = get_score(tokens[idx] + tokens[idx + 1], no_merge)
        return tokens


class _IntHashTable:
    """A hash table of non-negative integers with vectorized linear probing. Missing keys return -1."""

    def __init__(self):
        self.size = 0
        self._slots = np.full((1 << 16, 2), -1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._probe(keys)[1]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        entries = np.column_stack([keys, values])
        self.size += len(entries)
        if 2 * self.size > len(self._slots):
            entries = np.concatenate([self._slots[self._slots[:, 0] >= 0], entries])
            self._slots = np.full((1 << (2 * self.size).bit_length(), 2), -1)
        while len(entries):
            slot_idx, entry_idx = np.unique(
                self._probe(entries[:, 0])[0], return_index=True
            )
            self._slots[slot_idx] = entries[entry_idx]
            entries = np.delete(entries, entry_idx, axis=0)

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot index (the first free slot if the key is missing) and the value in that slot."""
        slot_idx = (
            keys.view(np.uint64) * _FIBONACCI >> (65 - len(self._slots).bit_length())
        ).view(np.int64)
        stored_keys, values = self._slots.take(slot_idx, axis=0).T
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slot_idx[collisions] = next_slot_idx = (slot_idx[collisions] + 1) & (
                len(self._slots) - 1
            )
            stored_keys, values[collisions] = self._slots.take(next_slot_idx, axis=0).T
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return slot_idx, values
