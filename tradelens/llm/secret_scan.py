"""Secrets in texts: credentials, access keys and long hexadecimal strings.

All rules are compiled into one automaton that passes over a text's bytes once
and tells where a match of any rule has just ended. Only there two small
automata of that rule run: one backwards to the leftmost start, one forwards
to the furthest end. So clean text costs one look-up a byte for all rules.
What follows the first line of a private key is read by a regular expression,
since where a key without an end line stops depends on what comes after it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.automaton import compile_rules, parse, reverse
from tradelens.llm.staging import read_table, prepare_workers


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are taken leftmost first, as long as possible and without
    overlap within the rule; then those go that ``keep``, if given, doesn't match in full.

    ``pattern`` must be able to end before another match of it can start inside.
    A match goes on over what ``rest``, a regular expression over bytes, matches right behind it.
    """

    kind: str
    pattern: str
    keep: str | None = None
    ignore_case: bool = False
    rest: re.Pattern[bytes] | None = None


_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
#: The lines of a private key up to its end line, or without one as far as they look like a key. Prose is no part of a
#: key, so texts that only name both lines far apart stay. Line breaks may be written as ``\n``, and lines be quoted.
_KEY_LINES = re.compile(rb"""
    (?: (?! -----
          | (?: [A-Za-z\x80-\xff]{1,20} [,.;:]? [ ]){8}
          | [\x80-\xff]{12} ) [\x00-\xff] )*+
    -----END[ ][A-Z ]*PRIVATE[ ]KEY-----
  | (?: (?:[\s"'>\#*|+,]|\\[nr])*+ (?:Proc-Type|DEK-Info): [^\n\\]*+ )*+
    (?: (?:[\s"'>\#*|+,]|\\[nr])*+
        (?: [A-Za-z0-9+/]{32,}+ ={0,2} | [A-Za-z0-9+/]{16,}+ ={0,2} (?= [ \t"',;+]*+ (?:[\r\n\\]|\Z) ) ) )*+
    (?: (?: [ \t"'+,]*+ (?:\r?\n|(?:\\r)?\\n(?:["'][ +,]*+\r?\n)?) | (?=[ ]) ) [ \t"'>\#*|+]*+
        [A-Za-z0-9+/]++ ={0,2} (?= [ \t"',;+]*+ (?:[\r\n\\]|\Z) ) )?
    """, re.X)
RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{12,}", ignore_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY_LINES),
    Rule("hosting_token", "gh[opsu]_[A-Za-z0-9]+", "gh[opsu]_[A-Za-z0-9]{36,}"),
)
#: The kinds that the report counts one by one.
COUNTED = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int>>"


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        trees = [parse(r.pattern, r.ignore_case) for r in rules]
        self.search = compile_rules(trees, anywhere=True).linked()
        self.backwards = [compile_rules([reverse(t)], anywhere=False).linked() for t in trees]
        self.forwards = [compile_rules([t], anywhere=False).linked() for t in trees]
        self.keeps = [r.keep and compile_rules([parse(r.keep, r.ignore_case)], anywhere=False).linked()
                      for r in rules]

    def byte_spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` in order."""
        state, free, found = self.search, [0] * len(self.rules), []
        for place, byte in enumerate(data):
            state = state[byte]
            if state[256]:
                for number in range(len(free)):
                    if state[256] >> number & 1 and place >= free[number]:
                        back = _longest(self.backwards[number], reversed(data[free[number]:place + 1]))
                        if not back:
                            continue  # it overlaps the match before
                        start = place + 1 - back
                        end = start + _longest(self.forwards[number], memoryview(data)[start:])
                        if rest := self.rules[number].rest:
                            end = rest.match(data, end).end()
                        free[number] = end
                        keep = self.keeps[number]
                        if not keep or _longest(keep, data[start:end]) == end - start:
                            found.append((start, end, number))
        return sorted(found)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in code points, by start and then in the rules' order."""
        data = text.encode()
        found = sorted((start, number, end) for start, end, number in self.byte_spans(data))
        places, done, chars = {}, 0, 0
        for place in sorted({p for start, _, end in found for p in (start, end)}):
            chars += len(data[done:place].decode())
            done, places[place] = place, chars
        return [(self.rules[number].kind, places[start], places[end]) for start, number, end in found]

    def mask(self, text: str) -> str:
        """``text`` with ``[kind]`` in place of each secret; overlapping ones share the first's."""
        parts, done = [], 0
        for kind, start, end in self.spans(text):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])


def _longest(state: list, data) -> int:
    """Length of the longest match at the start of ``data``, 0 if there is none."""
    longest = 0
    for length, byte in enumerate(data, 1):
        state = state[byte]
        if state[256]:
            longest = length
        elif state[257]:
            break
    return longest


@lru_cache(maxsize=2)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of secrets as an array of ``(kind, start, end)``; null texts have none."""
    prepare_workers()

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        scanner = _scanner(rules)
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t or "")] for t in texts],
                         dtype=object)
    return find(text)


def mask_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by its kind in brackets; null stays null."""
    prepare_workers()

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        scanner = _scanner(rules)
        return pd.Series([t and scanner.mask(t) for t in texts], dtype=object)
    return mask(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets for each row of ``docs (doc_id, text)``.

    ``spans`` lists all of them as ``kind:start:end``, ``base_sha256`` digests
    the list of the counted kinds. Other columns are ignored; repeated rows
    and rows without ``doc_id`` are reported like others.
    """
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("found"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    counted = F.filter("found", lambda s: s.kind.isin(*COUNTED))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in COUNTED],
        F.sha2(shown(counted), 256).alias("base_sha256"), shown(F.col("found")).alias("spans"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))
