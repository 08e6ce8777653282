"""Secret scans with one automaton for all rules.

The automaton tells, in one pass over the bytes of a text, where each rule matches.
Only from those places on are matches read to their end, so a text without secrets
costs one table look-up a byte, however many rules there are.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.llm.automaton import Automaton, Positions


class Rule(NamedTuple):
    """A kind of secret.  A match whose last group is shorter than ``least`` is no secret, but nothing else starts in it."""

    kind: str
    pattern: str
    least: int = 1
    ignore_case: bool = False


# The published forms of common credentials.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, True),
    Rule("access", r"(AKIA[A-Z0-9]+)", 16),
    Rule("hex", r"([0-9a-f]{32,})"),
    Rule("private_key", r"(-----BEGIN [A-Z ]*PRIVATE KEY-----)"),
    Rule("hosting", r"(gh[opsur]_[A-Za-z0-9]+)", 40),
    Rule("chat", r"(xox[abprs]-[A-Za-z0-9-]+)", 20),
    Rule("maps", r"(AIza[A-Za-z0-9_-]+)", 39),
    Rule("web_token", r"(eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)"),
)


def secret_spans(text: bytes, automaton: Automaton, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[int, int, int]]:
    """Start, number of the rule and end of each secret, as bytes, in order."""
    spans, free = [], [0] * len(rules)
    for start, matching in reversed(automaton.matches(text)):
        for number in matching:
            if start >= free[number]:  # the leftmost match covers its text
                rule, pattern = rules[number]
                match = pattern.match(text, start)
                free[number] = match.end()
                if len(match[match.re.groups]) >= rule.least:
                    spans.append((start, number, match.end()))
    return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to every row of ``docs`` (``text``): the ``kind``, ``start`` and ``stop`` of each, in order.

    Places are code points and ``stop`` is exclusive.  Matches of one rule don't
    overlap, those of different rules may.  A null or empty text has none, and
    repeated rows are each answered.  Other columns stay, except an earlier one
    named ``secrets``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Automaton([Positions(r.pattern, r.ignore_case) for r in rules]))
    kind = pa.struct({"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()})

    @F.arrow_udf("array<struct<kind: string, start: bigint, stop: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        compiled = [(r, re.compile(r.pattern.encode(), re.IGNORECASE if r.ignore_case else 0)) for r in rules]
        rows = []
        for text in texts.to_pylist():
            spans = secret_spans(text, shared.value, compiled)
            if spans and not text.isascii():
                chars = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)  # characters up to each byte
                spans = [(int(chars[a]) - 1, number, int(chars[b - 1])) for a, number, b in spans]
            rows.append([{"kind": rules[number].kind, "start": a, "stop": b} for a, number, b in spans])
        return pa.array(rows, pa.list_(kind))

    return docs.drop("secrets").withColumn("secrets", scan(F.coalesce("text", F.lit("")).cast("binary")))
