"""The smallest automaton that recognises all substrings of a text (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Suffix automaton built in linear time, with at most 2 states and 3 transitions per symbol.

    Every substring of the text corresponds to a path from state 0. For each state, ``moves`` holds
    the transitions by symbol, ``longest`` is the length of the longest substring that reaches it,
    ``fallback`` is its suffix link, and ``first_end`` is the exclusive end position of the first
    occurrence of its substrings.
    """

    def __init__(self, text: Iterable[Hashable]):
        transitions = [{}]
        max_length = [0]
        suffix_link = [-1]
        first_end = [0]
        last = 0
        for length, symbol in enumerate(text, 1):
            state, last = last, len(transitions)
            transitions.append({})
            max_length.append(length)
            suffix_link.append(0)
            first_end.append(length)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if max_length[target] == max_length[state] + 1:
                suffix_link[last] = target
                continue
            # Clone the target state, since only its shorter substrings also end at this position.
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            max_length.append(max_length[state] + 1)
            suffix_link.append(suffix_link[target])
            first_end.append(first_end[target])
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
        self.moves, self.longest = transitions, max_length
        self.fallback = suffix_link
        self.first_end = first_end

    def matching_statistics(
        self, symbols: Iterable[Hashable], within: int
    ) -> list[int]:
        """Return the length of the longest match against ``text[:within]`` ending at each symbol."""
        transitions = self.moves
        first_end = self.first_end
        state = length = 0
        lengths = []
        for symbol in symbols:
            while True:
                next_state = transitions[state].get(symbol)
                if next_state and first_end[next_state] <= within:
                    state, length = next_state, length + 1
                    break
                if not state:
                    break
                state = self.fallback[state]
                length = self.longest[state]
            lengths.append(length)
        return lengths
