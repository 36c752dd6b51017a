"""Compile SPDX license templates into word-level automata.

Plain text is required. ``<<beginOptional>>...<<endOptional>>`` marks an optional region and can be nested.
``<<var;name="...";match="...">>`` marks a variable. If ``match`` lists alternatives separated by ``|``, the
variable matches one of them. Otherwise it matches up to `MAX_REPLACED_WORDS` arbitrary words, and at least
one unless ``match`` accepts the empty string. Matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

MAX_REPLACED_WORDS = 12
MARKUP_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)

_WORD_BYTES = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_ANY_WORD = None


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


def spaced(words: Iterable[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that a substring search matches whole words only."""
    return b" %b " % b" ".join(words)


class Automaton:
    """A nondeterministic finite automaton (NFA) that accepts exactly the word sequences a template allows.

    States are numbered in template order, so every transition leads to a higher-numbered state.
    """

    def __init__(self, template: str):
        self._edges: list[dict[bytes | None, set[int]]] = []
        self._skips: list[set[int]] = []
        state = self._new_state()
        optional_stack = []
        required_phrases = []
        parts = MARKUP_PATTERN.split(template)
        for literal, tag, attributes in zip(
            parts[::3], [*parts[1::3], None], [*parts[2::3], None]
        ):
            words = split_words(literal.encode())
            state = self._chain(state, words)
            if not optional_stack:
                required_phrases.append(words)
            if tag == "var":
                state = self._replaceable(state, attributes)
            elif tag == "beginOptional":
                optional_stack.append(state)
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError("an optional region ends that never began")
                state = self._join([optional_stack.pop(), state])
        if optional_stack or not any(required_phrases):
            raise ValueError(
                "a template needs mandatory wording, and an end to each optional region"
            )

        #: The longest required phrase, used as a prefilter: text that does not contain it cannot match.
        self.anchor = max(map(spaced, required_phrases), key=len)
        self._accepting = state
        self._follow_skips()

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each matching word span, merging overlapping spans."""
        spans: list[tuple[int, int]] = []
        earliest_start: dict[int, int] = {}
        initial_edges = self._edges[0]
        for position, word in enumerate(words):
            if (
                not earliest_start
                and word not in initial_edges
                and _ANY_WORD not in initial_edges
            ):
                continue
            active_states = earliest_start | {0: position}
            earliest_start = {}
            for state, start in active_states.items():
                edges = self._edges[state]
                for target in (*edges.get(word, ()), *edges.get(_ANY_WORD, ())):
                    earliest_start[target] = min(
                        start, earliest_start.get(target, start)
                    )
            if (start := earliest_start.get(self._accepting)) is not None:
                while spans and spans[-1][1] > start:
                    start = min(start, spans.pop()[0])
                spans.append((start, position + 1))
        return spans

    def _new_state(self) -> int:
        self._edges.append(defaultdict(set))
        self._skips.append(set())
        return len(self._edges) - 1

    def _chain(self, state: int, words: Iterable[bytes | None]) -> int:
        for word in words:
            next_state = self._new_state()
            self._edges[state][word].add(next_state)
            state = next_state
        return state

    def _join(self, states: Iterable[int]) -> int:
        merged_state = self._new_state()
        for state in states:
            self._skips[state].add(merged_state)
        return merged_state

    def _replaceable(self, state: int, attributes: str) -> int:
        match = re.search(r'match="(.*)"', attributes, re.DOTALL)
        pattern = match[1] if match else ".+"
        if re.fullmatch(r"[\w |]+", pattern):
            return self._join(
                [
                    self._chain(state, split_words(option.encode()))
                    for option in pattern.split("|")
                ]
            )
        exit_states = [state] if re.fullmatch(pattern, "") else []
        for _ in range(MAX_REPLACED_WORDS):
            state = self._chain(state, [_ANY_WORD])
            exit_states.append(state)
        return self._join(exit_states)

    def _follow_skips(self) -> None:
        """Eliminate epsilon transitions (``_skips``) by copying the edges of each state's epsilon closure to it."""
        accepting_states = {self._accepting}
        for state in reversed(range(len(self._edges))):
            for targets in self._edges[state].values():
                if targets & accepting_states:
                    targets.add(self._accepting)
            for epsilon_target in self._skips[state]:
                for word, targets in self._edges[epsilon_target].items():
                    self._edges[state][word] |= targets
            if self._skips[state] & accepting_states:
                accepting_states.add(state)
