"""Regular expressions compiled to deterministic automata over bytes.

Patterns may hold literals, escapes (``\\xHH`` or a quoted sign), classes with ranges,
groups, ``|`` and the repeats ``? * + {n} {n,}``. They are built into one automaton by
subset construction and reduced to the fewest states. The result is one flat transition
array indexed by state and byte class.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class Automaton(NamedTuple):
    classes: bytes  # byte -> byte class
    width: int  # number of byte classes
    step: list[int]  # state + byte class -> next state; states are multiples of width
    rules: dict[int, int]  # accepting state -> bit set of the patterns that end there
    start: int
    accepting: int  # states from this one on accept
    dead: int  # the state that no match leaves, or -1


class _Nfa:
    def __init__(self) -> None:
        self.free: list[list[int]] = []  # state -> states reached without a byte
        self.eats: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.eats.append(None)
        return len(self.free) - 1


def _one(text: str, at: int) -> tuple[int, int]:
    """The byte written at ``at`` and where the next one begins."""
    if text[at] != "\\":
        return ord(text[at]), at + 1
    if text[at + 1] == "x":
        return int(text[at + 2 : at + 4], 16), at + 4
    return ord(text[at + 1]), at + 2


def parse(text: str, fold: bool = False) -> tuple:
    """The tree of a pattern: ("byte", set), ("join" | "any", parts) or ("many", part, least, most)."""

    def folded(found: set[int]) -> frozenset[int]:
        extra = {b ^ 0x20 for b in found if chr(b).isalpha() and b < 128} if fold else set()
        return frozenset(found | extra)

    def choices(at: int) -> tuple[tuple, int]:
        options, parts = [], []
        while at < len(text) and text[at] != ")":
            if text[at] == "|":
                options.append(("join", parts))
                parts, at = [], at + 1
                continue
            if text[at] == "(":
                part, at = choices(at + 1)
                at += 1
            elif text[at] == "[":
                found, at = set(), at + 1
                while text[at] != "]":
                    low, at = _one(text, at)
                    high = low
                    if text[at] == "-" and text[at + 1] != "]":
                        high, at = _one(text, at + 1)
                    found.update(range(low, high + 1))
                part, at = ("byte", folded(found)), at + 1
            else:
                byte, at = _one(text, at)
                part = ("byte", folded({byte}))
            if at < len(text) and text[at] in "?*+{":
                if text[at] == "{":
                    end = text.index("}", at)
                    least, comma, _ = text[at + 1 : end].partition(",")
                    part, at = ("many", part, int(least), None if comma else int(least)), end + 1
                else:
                    part, at = ("many", part, int(text[at] == "+"), 1 if text[at] == "?" else None), at + 1
            parts.append(part)
        return ("any", [*options, ("join", parts)]), at

    return choices(0)[0]


def reverse(tree: tuple) -> tuple:
    """The tree of all matches read backwards."""
    if tree[0] == "join":
        return "join", [reverse(part) for part in reversed(tree[1])]
    if tree[0] == "any":
        return "any", [reverse(part) for part in tree[1]]
    return (tree[0], reverse(tree[1]), *tree[2:]) if tree[0] == "many" else tree


def _build(nfa: _Nfa, tree: tuple, begin: int) -> int:
    """Add ``tree`` from state ``begin`` and return the state behind it."""
    kind = tree[0]
    if kind == "byte":
        end = nfa.state()
        nfa.eats[begin] = (tree[1], end)
        return end
    if kind == "join":
        for part in tree[1]:
            begin = _build(nfa, part, begin)
        return begin
    end = nfa.state()
    if kind == "any":
        for part in tree[1]:
            first = nfa.state()
            nfa.free[begin].append(first)
            nfa.free[_build(nfa, part, first)].append(end)
        return end
    _, part, least, most = tree
    for _ in range(least):
        begin = _build(nfa, part, begin)
    again = nfa.state()
    nfa.free[begin] += [again, end]
    if most is None:
        back = _build(nfa, part, again)
        nfa.free[back] += [again, end]
    elif most > least:
        nfa.free[_build(nfa, part, again)].append(end)
    return end


def compile_all(trees: Sequence[tuple], anywhere: bool = False) -> Automaton:
    """One automaton for all ``trees``; with ``anywhere`` a match may begin at any byte."""
    nfa = _Nfa()
    start = nfa.state()
    ends = {}
    for i, tree in enumerate(trees):
        first = nfa.state()
        nfa.free[start].append(first)
        ends[_build(nfa, tree, first)] = 1 << i

    def closed(states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in nfa.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(x for x in found if nfa.eats[x] or x in ends)

    kinds: dict[tuple, int] = {}
    eaten = sorted({e[0] for e in nfa.eats if e}, key=sorted)
    classes = bytes(kinds.setdefault(tuple(b in e for e in eaten), len(kinds)) for b in range(256))
    sample = [classes.index(k) for k in range(len(kinds))]
    begin = closed({start})
    number, todo, table = {begin: 0}, [begin], []
    while todo:
        now, row = todo.pop(0), []
        for byte in sample:
            then = {e[1] for x in now if (e := nfa.eats[x]) and byte in e[0]} | ({start} if anywhere else set())
            state = closed(then)
            if state not in number:
                number[state] = len(number)
                todo.append(state)
            row.append(number[state])
        table.append(row)
    accepts = [sum({ends[x] for x in state if x in ends}) for state in number]

    block = accepts  # split blocks of equivalent states until their moves agree
    while True:
        names: dict[tuple, int] = {}
        finer = [names.setdefault((block[s], *(block[t] for t in row)), len(names)) for s, row in enumerate(table)]
        if len(names) == len(set(block)):
            break
        block = finer
    block = finer
    first = {b: s for s, b in reversed(list(enumerate(block)))}
    order = {b: i * len(sample) for i, b in enumerate(sorted(first, key=lambda b: (accepts[first[b]] > 0, first[b])))}
    step = [order[block[t]] for b in order for t in table[first[b]]]
    rules = {at: accepts[first[b]] for b, at in order.items() if accepts[first[b]]}
    width = len(sample)
    dead = next((s for s in range(0, len(step), width) if s not in rules and set(step[s : s + width]) == {s}), -1)
    return Automaton(classes, width, step, rules, order[block[0]], min(rules, default=len(step)), dead)


def first_end(automaton: Automaton, data: bytes, begin: int) -> int | None:
    """Where the first match from ``begin`` on is complete."""
    state = automaton.start
    for i in range(begin, len(data)):
        state = automaton.step[state + automaton.classes[data[i]]]
        if state >= automaton.accepting:
            return i + 1
    return None


def longest(automaton: Automaton, data: bytes, begin: int, end: int, back: bool = False) -> int | None:
    """Where the longest match from ``begin`` stops, going up to ``end``, or back down to it."""
    state, found = automaton.start, None
    for i in range(begin - 1, end - 1, -1) if back else range(begin, end):
        state = automaton.step[state + automaton.classes[data[i]]]
        if state >= automaton.accepting:
            found = i if back else i + 1
        elif state == automaton.dead:
            break
    return found
