"""Search: diet filter, literal name search, paging and batch answering,
checked against a brute-force scan."""

from __future__ import annotations

import os
import pickle
import random
import tempfile

import pyarrow as pa
import pytest

from macrospark.operators import search as S
from macrospark.operators.terms import TermFinder, term_hashes


def test_terms_are_found_whatever_their_length(chance=random.Random(5)):
    # Made-up names of few letters, so that terms overlap and begin alike.
    names = ["".join(chance.choice("abé ") for _ in range(chance.choice([0, 4, 30, 150]))) for _ in range(400)] + [None]
    terms = {name[i:i + chance.choice([1, 3, 31, 32, 33, 90])] for name in names[:80] if name for i in range(0, len(name), 9)}
    terms = sorted(terms | {"zz", "é" * 40})
    finder = TermFinder(*term_hashes(pa.array(terms)))
    found = [pair for part in finder.find(pa.array(names)) for pair in zip(*part.to_pydict().values())]
    assert sorted(found) == [(i, t) for i, name in enumerate(names) for t in terms if t in (name or "")]
    # Memory depends on the number of terms, not on their length.
    long = TermFinder(*term_hashes(pa.array([f"{i:05d}" * 120 for i in range(20_000)])))
    assert len(pickle.dumps(long)) < 1_500_000
