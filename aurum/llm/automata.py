"""Probabilistic automata inferred from example strings.

The examples form a prefix tree with counts. States whose futures are statistically alike are merged, from the root
outwards, so that what repeats in a format becomes a loop. The result gives any string a likelihood.
"""

from __future__ import annotations

import math

#: A string is read as kinds of characters; punctuation stands for itself.
KINDS = str.maketrans({**{c: "h" for c in "abcdef"}, **{c: "l" for c in "ghijklmnopqrstuvwxyz"},
                       **{c: "U" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}, **{c: "0" for c in "0123456789"}})
END = ""
#: Chance of a wrong refusal to merge two states.
ALPHA = 0.01
#: Likelihood of a step that no example took.
UNSEEN = 1e-4


class Automaton:
    """States are numbered; ``count[s][symbol]`` strings left state s by symbol (``END``: stopped) for ``to[s][symbol]``."""

    def __init__(self, examples: list[str]):
        self.count: list[dict[str, int]] = [{}]
        self.to: list[dict[str, int]] = [{}]
        for text in examples:
            state = 0
            for symbol in text.translate(KINDS):
                self.count[state][symbol] = self.count[state].get(symbol, 0) + 1
                if symbol not in self.to[state]:
                    self.to[state][symbol] = len(self.to)
                    self.to.append({})
                    self.count.append({})
                state = self.to[state][symbol]
            self.count[state][END] = self.count[state].get(END, 0) + 1
        self._merge_alike()
        self.steps = [{c: math.log2(n / sum(seen.values())) for c, n in seen.items()} for seen in self.count]

    def _alike(self, a: int, b: int) -> bool:
        pairs, reach = [(a, b)], math.sqrt(0.5 * math.log(2 / ALPHA))
        while pairs:
            a, b = pairs.pop()
            one, two = self.count[a], self.count[b]
            n, m = sum(one.values()), sum(two.values())
            if not n or not m:
                continue
            bound = reach * (n ** -0.5 + m ** -0.5)
            if bound < 1 and any(abs(one.get(c, 0) / n - two.get(c, 0) / m) > bound for c in one.keys() | two.keys()):
                return False
            pairs += [(self.to[a][c], self.to[b][c]) for c in self.to[a].keys() & self.to[b].keys() if self.to[a][c] != self.to[b][c]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the subtree of b to a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for symbol, n in self.count[b].items():
                self.count[a][symbol] = self.count[a].get(symbol, 0) + n
            for symbol, child in self.to[b].items():
                if symbol in self.to[a]:
                    pairs.append((self.to[a][symbol], child))
                else:
                    self.to[a][symbol] = child

    def _merge_alike(self) -> None:
        kept, border = [0], [(0, c) for c in sorted(self.to[0])]
        while border:
            parent, symbol = border.pop(0)
            state = self.to[parent][symbol]
            if state in kept:
                continue
            for other in kept:
                if self._alike(other, state):
                    self.to[parent][symbol] = other
                    self._fold(other, state)
                    break
            else:
                kept.append(state)
            border = [(s, c) for s in kept for c in sorted(self.to[s]) if self.to[s][c] not in kept]
        names = {s: i for i, s in enumerate(kept)}
        self.to = [{c: names[t] for c, t in self.to[s].items()} for s in kept]
        self.count = [self.count[s] for s in kept]

    def bits(self, text: str) -> float:
        """log2 of the likelihood of ``text``."""
        state, total, unseen = 0, 0.0, math.log2(UNSEEN)
        for symbol in text.translate(KINDS):
            total += self.steps[state].get(symbol, unseen)
            state = self.to[state].get(symbol, 0)
        return total + self.steps[state].get(END, unseen)
