"""Quality rules applied as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes
only the cost, never the outcome: each rule runs on what the rules before it
left. A sample shows what every rule costs and how much it rejects; the rules
then run in order of rejections per second.

Null texts count as empty and are rejected for their length. Repeated rows are
judged alike; columns of the input pass through unchanged.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.shared import unused
from macrospark.llm.text import (SPACE, RollingHash, append, lines, mix, per_row, running, slices,
                                 words)

WINDOW = 8
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars)] = True
    return out


SYMBOLS = _table(b"#*$%&|<>")
CAPITALS, SMALL = _table(bytes(range(65, 91))), _table(bytes(range(97, 123)))
# First bytes of characters beyond ASCII, without those of signs and emoji.
OTHER_LETTERS = _table(bytes([*range(0xC3, 0xE2), *range(0xE3, 0xEE), 0xEF]))


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(words(data, offsets)[2])


def count_repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text that lie in an 8-word window which the text holds
    twice or more."""
    starts, ends, of = words(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(of))
    hashes = RollingHash(RollingHash(data).spans(starts, ends))
    first = np.flatnonzero(np.arange(len(starts)) + WINDOW <= of[row + 1])
    keys = mix(hashes.spans(first, first + WINDOW) + row[first].astype(np.uint64))
    _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = first[count[group] > 1]
    edges = np.zeros(len(starts) + 1, np.int64)
    edges[again] += 1
    edges[again + WINDOW] -= 1
    return per_row(np.cumsum(edges[:-1]) > 0, of)


def count_repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    starts, ends, row = lines(data, offsets)
    solid = running(~SPACE[data])
    full = solid[ends] > solid[starts]
    starts, ends, row = starts[full], ends[full], row[full]
    keys = mix(RollingHash(data).spans(starts, ends) + row.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    n = len(offsets) - 1
    return np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n)


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The columns of MEASURES for a group of texts."""
    inside = ~SPACE[data] & ((data & 0xC0) != 0x80)  # one byte of each character
    return (count_words(data, offsets), per_row(inside, offsets), per_row(SYMBOLS[data], offsets),
            count_repeated_lines(data, offsets), count_repeated_words(data, offsets))


class Rule(NamedTuple):
    """``rejects`` takes the bytes and offsets of some texts and flags the bad ones."""

    name: str
    rejects: Callable[[np.ndarray, np.ndarray], np.ndarray]


def too_short(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return count_words(data, offsets) < 20


def repetitive(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return 100 * count_repeated_words(data, offsets) > 30 * count_words(data, offsets)


def symbol_ridden(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than one markup symbol for every three words: tables and debris."""
    return 3 * per_row(SYMBOLS[data], offsets) > count_words(data, offsets)


def shouting(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More capital than small letters, in a text of mostly Latin ones. Other
    scripts may have no capitals, and a few Latin names tell nothing there."""
    capitals, small = per_row(CAPITALS[data], offsets), per_row(SMALL[data], offsets)
    return (capitals > small) & (capitals + small > per_row(OTHER_LETTERS[data], offsets))


def stuttering(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than a third of the words equal the word before them."""
    starts, ends, of = words(data, offsets)
    hashes = RollingHash(data).spans(starts, ends)
    same = np.zeros(len(starts), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[of[:-1][of[:-1] < len(starts)]] = False
    return 3 * per_row(same, of) > np.diff(of)


def repeating_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than half of the lines are copies of earlier ones."""
    n_lines = 1 + per_row(data == 10, offsets)
    return 2 * count_repeated_lines(data, offsets) > n_lines


RULES = (Rule("too short", too_short), Rule("repetitive", repetitive),
         Rule("stutter", stuttering), Rule("symbols", symbol_ridden), Rule("capitals", shouting),
         Rule("repeated lines", repeating_lines))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                sample_rows: int = 2000) -> tuple[Rule, ...]:
    """``rules`` by rejections per second of work, measured on about
    ``sample_rows`` documents. The sample is timed where its rows lie; only one
    row per rule and task comes back."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            column = pa.array(batch["value"], pa.string(), from_pandas=True)
            for _, _, data, offsets in slices(column):
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    bad = int(rule.rejects(data, offsets).sum())
                    yield pd.DataFrame({"rule": [k], "bad": [bad],
                                        "seconds": [time.perf_counter() - began]})

    texts = docs.select(F.col(text).cast("string").alias("value")).sample(share, seed=7)
    per_rule = (texts.mapInPandas(trial, "rule int, bad long, seconds double").groupBy("rule")
                .agg((F.sum("bad") / F.sum("seconds")).alias("rate")))
    rates = {r.rule: r.rate or 0.0 for r in per_rule.collect()}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -rates.get(k, 0.0)))


def cascade(rules: tuple[Rule, ...], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True for each text that no rule rejects; a rule sees only what is left."""
    passes = np.ones(len(offsets) - 1, dtype=bool)
    left = np.arange(len(passes))
    for rule in rules:
        bad = rule.rejects(data, offsets)
        if bad.any():
            passes[left[bad]] = False
            left, sizes = left[~bad], np.diff(offsets)
            data = data[np.repeat(~bad, sizes)]
            offsets = np.concatenate([[0], np.cumsum(sizes[~bad])])
    return passes


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: bool = False,
          text: str = "text", keep_text: bool = True, verdict: str = "passes") -> DataFrame:
    """``docs`` with the cascade's verdict in column ``verdict``, and on demand
    with the columns of MEASURES, which are counted for every document."""
    ordered = order_rules(docs, rules, text)

    def columns(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        passes = cascade(ordered, data, offsets)
        return (passes, *measure(data, offsets)) if measures else (passes,)

    return append(docs, columns, f"{verdict} boolean" + f", {MEASURES}" * measures, text,
                  keep_text)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with the columns they came with."""
    verdict = unused(docs, "passes")
    return judge(docs, rules, text=text, verdict=verdict).where(verdict).select(*docs.columns)
