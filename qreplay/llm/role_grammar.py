"""Cheapest repairs of a conversation's role order, by generalised LR parsing.

A conversation may open with a system turn, and then user and assistant turns
alternate in pairs.  The parser reads turns from left to right and follows every
repair at once: keep a turn, give it another role, delete it, or insert a new
one.  The stacks of these parses share their lower parts.  Two stacks with the
same state on top accept the same turns from there on, so they merge, and the
one with the smaller (cost, edits) stays.

Turns come as one letter each: ``s``, ``u`` and ``a`` for the roles, ``x`` for
any other role, the capital where the text is cut off, and ``-`` for a turn that
has to go.  Edits come as ``K`` (keep), ``R`` (rerole), ``D`` (delete) and ``I``
(insert).
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

RULES = [("start", ("talk",)), ("talk", ()), ("talk", ("pairs",)), ("talk", ("s", "pairs")),
         ("pairs", ("u", "a")), ("pairs", ("pairs", "u", "a"))]
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3


def _closed(items: Iterable[tuple[int, int]]) -> frozenset[tuple[int, int]]:
    """The items with those of every rule that can begin at their dots."""
    found, todo = set(), list(items)
    while todo:
        rule, dot = item = todo.pop()
        if item not in found:
            found.add(item)
            todo += [(i, 0) for i, (name, _) in enumerate(RULES) if RULES[rule][1][dot : dot + 1] == (name,)]
    return frozenset(found)


def _automaton() -> tuple[list[dict[str, int]], list[list[tuple[int, str]]]]:
    """For each parser state, the state after each symbol, and the reductions:
    how many symbols a finished rule takes off the stack, and its name."""
    states, after = [_closed([(0, 0)])], []
    for state in states:
        moves: dict[str, list[tuple[int, int]]] = {}
        for rule, dot in state:
            for symbol in RULES[rule][1][dot : dot + 1]:
                moves.setdefault(symbol, []).append((rule, dot + 1))
        targets = {symbol: _closed(items) for symbol, items in moves.items()}
        states += [t for t in dict.fromkeys(targets.values()) if t not in states]
        after.append({symbol: states.index(t) for symbol, t in targets.items()})
    ends = [[(len(RULES[r][1]), RULES[r][0]) for r, dot in s if r and dot == len(RULES[r][1])] for s in states]
    return after, ends


AFTER, REDUCTIONS = _automaton()
ACCEPTED = AFTER[0]["talk"]

Stack = tuple  # (state, the stack below)


class Parse(NamedTuple):
    cost: int
    edits: str
    stack: Stack


def _shifted(parse: Parse, roles: str, cost: int, edit: str) -> list[Parse]:
    after = AFTER[parse.stack[0]]
    return [Parse(parse.cost + cost, parse.edits + edit, (after[r], parse.stack)) for r in roles if r in after]


def _merge(parses: Iterable[Parse]) -> tuple[Parse, ...]:
    """Close parses under reductions and insertions, one for each stack top."""
    best: dict[int, Parse] = {}
    todo = sorted(parses, reverse=True)  # the cheapest comes first
    while todo:
        parse = todo.pop()
        state = parse.stack[0]
        if state in best and best[state][:2] <= parse[:2]:
            continue
        best[state] = parse
        todo += _shifted(parse, "ua", INSERT, "I")
        for size, name in REDUCTIONS[state]:
            stack = parse.stack
            for _ in range(size):
                stack = stack[1]
            todo.append(Parse(parse.cost, parse.edits, (AFTER[stack[0]][name], stack)))
    return tuple(best.values())


START = _merge([Parse(0, "", (0, None))])


@lru_cache(maxsize=100_000)
def advance(parses: tuple[Parse, ...], turns: str) -> tuple[int, str, tuple[Parse, ...]]:
    """Read more turns.

    Returns the cost and the edits that no later turn can change, and the
    parses with what is still open.
    """
    for turn in turns:
        role, extra = turn.lower(), CUT_OFF if turn.isupper() else 0
        following = [p._replace(cost=p.cost + DELETE, edits=p.edits + "D") for p in parses]
        if turn != "-":
            for p in parses:
                following += _shifted(p, role, extra, "K") + _shifted(p, "ua", REROLE + extra, "R")
        parses = _merge(following)
    cost, edits = min(p.cost for p in parses), os.path.commonprefix([p.edits for p in parses])
    rest = sorted((p._replace(cost=p.cost - cost, edits=p.edits[len(edits) :]) for p in parses), key=lambda p: p[:2])
    return cost, edits, tuple(rest)


def finish(parses: tuple[Parse, ...]) -> tuple[int, str]:
    """Cost and edits still open when no turn follows."""
    return min(p[:2] for p in parses if p.stack[0] == ACCEPTED)
