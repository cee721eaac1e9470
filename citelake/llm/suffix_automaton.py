"""A generalised suffix automaton over the words of test items.

It accepts every contiguous word sequence that occurs in any item (Blumer et al., "The smallest
automaton recognizing the subwords of a text", 1985). Streaming a text through it word by word
yields the longest match ending at each position.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

ROOT = 0
_NO_STATE = -1


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored in flat arrays for compact serialisation and fast loading.

    A *window* is a word n-gram from an item that counts as a match. Each ``*_bounds`` array holds
    per-state or per-window offsets into the arrays declared after it.
    """

    symbols: dict[bytes, int]
    longest: array
    links: array
    edge_bounds: array
    edge_symbols: array
    edge_targets: array
    window_bounds: array
    window_widths: array
    item_bounds: array
    items: array
    next_with_windows: array

    @classmethod
    def build(
        cls, items: Sequence[Sequence[bytes]], widths: Sequence[int]
    ) -> SuffixAutomaton:
        """Build the automaton for ``items``, with each item's window size given by ``widths``."""
        symbols: dict[bytes, int] = {}
        encoded = [
            [symbols.setdefault(word, len(symbols)) for word in item] for item in items
        ]
        builder = _AutomatonBuilder()
        for item in encoded:
            builder.add(item)

        items_by_window = defaultdict(set)
        for item_index, (item, width) in enumerate(zip(encoded, widths)):
            for state in builder.window_states(item, width):
                items_by_window[state, width].add(item_index)
        windows = sorted(items_by_window)
        n_windows = [0] * len(builder.links)
        for state, _ in windows:
            n_windows[state] += 1

        output_links = [ROOT] * len(builder.links)
        for state in sorted(
            range(1, len(output_links)), key=builder.longest.__getitem__
        ):
            link = builder.links[state]
            output_links[state] = link if n_windows[link] else output_links[link]

        return cls(
            symbols,
            array("i", builder.longest),
            array("i", builder.links),
            array("i", accumulate(map(len, builder.edges), initial=0)),
            array("i", chain.from_iterable(map(sorted, builder.edges))),
            array(
                "i",
                (edges[symbol] for edges in builder.edges for symbol in sorted(edges)),
            ),
            array("i", accumulate(n_windows, initial=0)),
            array("i", (width for _, width in windows)),
            array(
                "i",
                accumulate(
                    (len(items_by_window[window]) for window in windows), initial=0
                ),
            ),
            array(
                "i", chain.from_iterable(items_by_window[window] for window in windows)
            ),
            array("i", output_links),
        )

    def stream(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state, length = ROOT, 0
        for word in words:
            symbol = self.symbols.get(word, -1)
            while (
                target := self._follow(state, symbol)
            ) == _NO_STATE and state != ROOT:
                state = self.links[state]
                length = self.longest[state]
            if target != _NO_STATE:
                state, length = target, length + 1
            yield state, length

    def windows_ending(self, state: int, length: int) -> Iterator[int]:
        """Yield the windows that are suffixes of the match with the given state and length."""
        while state != ROOT:
            for window in range(
                self.window_bounds[state], self.window_bounds[state + 1]
            ):
                if self.window_widths[window] <= length:
                    yield window
            state = self.next_with_windows[state]

    def items_of(self, window: int) -> array:
        """Return the indices of the items that contain ``window``."""
        return self.items[self.item_bounds[window] : self.item_bounds[window + 1]]

    def _follow(self, state: int, symbol: int) -> int:
        end = self.edge_bounds[state + 1]
        edge = bisect_left(self.edge_symbols, symbol, self.edge_bounds[state], end)
        found = edge < end and self.edge_symbols[edge] == symbol
        return self.edge_targets[edge] if found else _NO_STATE


class _AutomatonBuilder:
    """Incremental builder. Each state represents the substrings with the same end positions."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links = [_NO_STATE]
        self.longest = [0]

    def add(self, item: Sequence[int]) -> None:
        state = ROOT
        for symbol in item:
            has_edge = symbol in self.edges[state]
            state = (
                self._own_target(state, symbol)
                if has_edge
                else self._extend(state, symbol)
            )

    def window_states(self, item: Sequence[int], width: int) -> Iterator[int]:
        state = ROOT
        for n_read, symbol in enumerate(item, 1):
            state = self.edges[state][symbol]
            while self.longest[self.links[state]] >= width:
                state = self.links[state]
            if n_read >= width:
                yield state

    def _extend(self, state: int, symbol: int) -> int:
        new_state = self._new_state({}, ROOT, self.longest[state] + 1)
        while state != _NO_STATE and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.links[state]
        if state != _NO_STATE:
            self.links[new_state] = self._own_target(state, symbol)
        return new_state

    def _own_target(self, state: int, symbol: int) -> int:
        """Return the edge's target, cloning it first if it also represents longer substrings."""
        target = self.edges[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.edges[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state != _NO_STATE and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.links[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, max_length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.longest.append(max_length)
        return len(self.links) - 1
