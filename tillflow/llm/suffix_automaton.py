"""A generalised suffix automaton over sequences of word ids (Blumer et al., 1985).

It accepts every substring of every item and has at most two states per input word. Each state
represents the suffixes of its longest string that are longer than any string of the state its
suffix link points to.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Hashable, Iterable, Iterator, Sequence
from itertools import accumulate

_ROOT = 0


class SuffixAutomaton:
    """Matches item windows: any ``window`` consecutive words, or the whole item if shorter."""

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int):
        builder = _AutomatonBuilder()
        for _, words in items:
            builder.add(words)
        self._window = window
        self._lengths = array("i", builder.lengths)
        self._links = array("i", builder.links)
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._labels = array("i")
        self._targets = array("i")
        for edges in builder.edges:
            labels = sorted(edges)
            self._labels.extend(labels)
            self._targets.extend(map(edges.get, labels))
        self._items = self._items_by_state(items)
        self._nearest_holder = self._nearest(self._items)

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        first_edge = self._first_edge
        labels = self._labels
        targets = self._targets
        state = length = _ROOT
        for word in words:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(labels, word, first_edge[state], end)
                if edge < end and labels[edge] == word:
                    state, length = targets[edge], length + 1
                    break
                if state == _ROOT:
                    break
                state = self._links[state]
                length = self._lengths[state]
            yield state, length

    def find(self, words: Iterable[int]) -> tuple[list[tuple[int, int]], set]:
        """Return the longest span of matched windows ending at each word, if any, and their item ids."""
        spans, output_states = [], set()
        for end, (state, length) in enumerate(self.walk(words), start=1):
            output_state = self._nearest_holder[state]
            if output_state == state and length < min(
                self._lengths[state], self._window
            ):
                output_state = self._nearest_holder[self._links[state]]
            if output_state != _ROOT:
                span_length = (
                    length if length >= self._window else self._lengths[output_state]
                )
                spans.append((end - span_length, end))
            while output_state != _ROOT and output_state not in output_states:
                output_states.add(output_state)
                output_state = self._nearest_holder[self._links[output_state]]
        return spans, {
            item_id
            for output_state in output_states
            for item_id in self._items[output_state]
        }

    def _items_by_state(
        self, items: Sequence[tuple[Hashable, Sequence[int]]]
    ) -> dict[int, tuple]:
        """Map each output state (one representing a window) to the items containing that window."""
        lengths = self._lengths
        links = self._links
        window = self._window
        full_window_states = self._nearest(
            {
                state
                for state, link in enumerate(links)
                if lengths[link] < window <= lengths[state]
            }
        )
        ids_by_state = defaultdict(set)
        for item_id, words in items:
            path = [state for state, _ in self.walk(words)]
            for output_state in [
                full_window_states[state] for state in path[window - 1 :]
            ] or path[-1:]:
                ids_by_state[output_state].add(item_id)
        interned: dict[tuple, tuple] = {}
        return {
            state: interned.setdefault(tuple(ids), tuple(ids))
            for state, ids in ids_by_state.items()
        }

    def _nearest(self, marked_states: Container[int]) -> array:
        """Map each state to its nearest marked suffix-link ancestor (including itself), or the root."""
        nearest = array("i", [_ROOT]) * len(self._lengths)
        for state in sorted(range(1, len(nearest)), key=self._lengths.__getitem__):
            nearest[state] = (
                state if state in marked_states else nearest[self._links[state]]
            )
        return nearest


class _AutomatonBuilder:
    """Builds the automaton incrementally. The root's suffix link points to itself."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.lengths = [0]
        self.links = [_ROOT]

    def add(self, words: Sequence[int]) -> None:
        last = _ROOT
        for word in words:
            last = (
                self._reach(last, word)
                if word in self.edges[last]
                else self._grow(last, word)
            )

    def _grow(self, state: int, word: int) -> int:
        new_state = self._new_state({}, self.lengths[state] + 1, _ROOT)
        while word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if self.edges[state][word] != new_state:
            self.links[new_state] = self._reach(state, word)
        return new_state

    def _reach(self, state: int, word: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``word``, cloning if needed."""
        target = self.edges[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(dict(self.edges[target]), length, self.links[target])
        self.links[target] = clone
        while self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(self, edges: dict[int, int], length: int, link: int) -> int:
        self.edges.append(edges)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.lengths) - 1
