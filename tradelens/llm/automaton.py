"""Finite automata for several regular expressions at once.

Expressions over bytes are turned into one nondeterministic automaton, made
deterministic by subset construction and minimised. The result is a transition
array: following it costs one look-up per byte, however many rules there are.

Supported: literals, ``\\xHH`` and escaped characters, ``[...]`` with ranges,
groups, ``|``, ``*``, ``+``, ``?``, ``{m}``, ``{m,}`` and ``{m,n}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: A parsed expression: ("set", bytes), ("cat", parts), ("or", parts) or ("rep", part, least, most).
Node = tuple

_TOKEN = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|\{(\d+)(,?)(\d*)\}|(.)", re.S)


def parse(pattern: str, ignore_case: bool = False) -> Node:
    """The expression as a tree."""
    tokens = [_token(m) for m in _TOKEN.finditer(pattern)]
    at = 0

    def fold(values: set[int]) -> Node:
        if ignore_case:
            values = values | {ord(c) for v in values for c in (chr(v).lower() + chr(v).upper()) if v < 128}
        return "set", frozenset(values)

    def either() -> Node:
        nonlocal at
        options = [sequence()]
        while at < len(tokens) and tokens[at] == "|":
            at += 1
            options.append(sequence())
        return options[0] if len(options) == 1 else ("or", options)

    def sequence() -> Node:
        nonlocal at
        parts = []
        while at < len(tokens) and tokens[at] not in ("|", ")"):
            part = atom()
            while at < len(tokens) and (bounds := _bounds(tokens[at])):
                part, at = ("rep", part, *bounds), at + 1
            parts.append(part)
        return "cat", parts

    def atom() -> Node:
        nonlocal at
        token = tokens[at]
        at += 1
        if token == "(":
            inner = either()
            at += 1
            return inner
        if token != "[":
            return fold({_value(token)})
        values: set[int] = set()
        while tokens[at] != "]":
            low = _value(tokens[at])
            if tokens[at + 1] == "-" and tokens[at + 2] != "]":
                values |= set(range(low, _value(tokens[at + 2]) + 1))
                at += 3
            else:
                values.add(low)
                at += 1
        at += 1
        return fold(values)

    return either()


def _token(match: re.Match) -> str | int | tuple[int, int | None]:
    """Special characters as text, literal ones as numbers, counts as pairs."""
    code, escaped, least, comma, most, plain = match.groups()
    if code or escaped:
        return int(code, 16) if code else ord(escaped)
    if least:
        return int(least), int(most) if most else None if comma else int(least)
    return plain


def _value(token: str | int) -> int:
    return token if isinstance(token, int) else ord(token)


def _bounds(token) -> tuple[int, int | None] | None:
    if isinstance(token, tuple):
        return token
    return {"*": (0, None), "+": (1, None), "?": (0, 1)}.get(token)


def reverse(node: Node) -> Node:
    """The expression that matches the same bytes read backwards."""
    kind, body, *rest = node
    if kind == "set":
        return node
    if kind == "rep":
        return kind, reverse(body), *rest
    parts = [reverse(part) for part in body]
    return kind, parts[::-1] if kind == "cat" else parts


@dataclass(frozen=True)
class Automaton:
    """``rows[state][byte]`` is the next state, ``accepts[state]`` has bit ``i`` if rule ``i`` ends there."""

    rows: tuple[tuple[int, ...], ...]
    accepts: tuple[int, ...]

    def linked(self) -> list:
        """The start state as a list: its 256 successors, its rules, and whether only it can follow."""
        states: list[list] = [[] for _ in self.rows]
        for number, (row, rules) in enumerate(zip(self.rows, self.accepts)):
            states[number].extend([*(states[target] for target in row), rules, set(row) == {number}])
        return states[0]


def compile_rules(rules: list[Node], anywhere: bool) -> Automaton:
    """One automaton for all rules; with ``anywhere`` a match may start at every byte."""
    arcs: list[list[tuple[frozenset[int], int]]] = []
    empty: list[list[int]] = []

    def state() -> int:
        arcs.append([])
        empty.append([])
        return len(arcs) - 1

    def build(node: Node, start: int) -> int:
        """Add ``node`` behind ``start``; the state it ends in."""
        kind, body, *bounds = node
        if kind == "set":
            end = state()
            arcs[start].append((body, end))
            return end
        if kind == "cat":
            for part in body:
                start = build(part, start)
            return start
        if kind == "or":
            end = state()
            for part in body:
                entry = state()
                empty[start].append(entry)
                empty[build(part, entry)].append(end)
            return end
        least, most = bounds
        for _ in range(least):
            start = build(body, start)
        end = state()
        empty[start].append(end)
        if most is None:
            loop = state()
            empty[start].append(loop)
            back = build(body, loop)
            empty[back] += [loop, end]
        for _ in range((most or least) - least):
            entry = state()
            empty[start].append(entry)
            start = build(body, entry)
            empty[start].append(end)
        return end

    root = state()
    ends = {}
    for number, rule in enumerate(rules):
        entry = state()
        empty[root].append(entry)
        ends[build(rule, entry)] = 1 << number

    def closure(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for target in empty[todo.pop()]:
                if target not in seen:
                    seen.add(target)
                    todo.append(target)
        return frozenset(s for s in seen if arcs[s] or s in ends)

    # bytes that no rule tells apart share a column while the subsets are built
    sets = list(dict.fromkeys(values for row in arcs for values, _ in row))
    kinds: dict[tuple, int] = {}
    column = [kinds.setdefault(tuple(byte in s for s in sets), len(kinds)) for byte in range(256)]
    sample = [column.index(k) for k in range(len(kinds))]

    first = closure({root})
    numbers, order, table = {first: 0}, [first], []
    for subset in order:
        row = []
        for byte in sample:
            target = {end for s in subset for values, end in arcs[s] if byte in values}
            reached = closure(target) | (first if anywhere else frozenset())
            if reached not in numbers:
                numbers[reached] = len(order)
                order.append(reached)
            row.append(numbers[reached])
        table.append(row)
    accepts = [sum({ends[s] for s in subset if s in ends}) for subset in order]
    return _minimise(table, accepts, column)


def _minimise(table: list[list[int]], accepts: list[int], column: list[int]) -> Automaton:
    """Merge states that no input tells apart, and give every byte its own column."""
    block, count = accepts, len(set(accepts))
    while True:
        names: dict[tuple, int] = {}
        block = [names.setdefault((block[s], *(block[t] for t in row)), len(names)) for s, row in enumerate(table)]
        if len(names) == count:
            break
        count = len(names)
    member = {b: s for s, b in reversed(list(enumerate(block)))}
    rows = tuple(tuple(block[table[member[b]][k]] for k in column) for b in range(count))
    return Automaton(rows, tuple(accepts[member[b]] for b in range(count)))
