"""Periodic runs against a brute-force search, and whole texts through Spark."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlens.llm import periodic_runs as pr


def _by_hand(words):
    """Every longest stretch with a period, kept where no smaller period fits it."""
    n, runs = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(6, 4 * period):
                stretch = words[i : i + length]
                if not any(all(stretch[k] == stretch[k + q] for k in range(length - q)) for q in range(1, period)):
                    runs.append((i, length, period))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=6))
def test_runs_match_brute_force(parts):
    words = [w for part, times in parts for w in part * times]
    assert pr.periodic_runs(np.array(words, np.int64)) == _by_hand(words)


def test_collapse_keeps_first_periods():
    words = list("xababababyyyyyyz")
    runs = pr.periodic_runs(np.array([ord(w) for w in words]))
    assert runs == [(1, 8, 2), (9, 6, 1)]
    assert "".join(pr.collapse(words, runs)) == "xabyz"


def test_texts(spark):
    # Made-up texts: none, too short, white space that doesn't end words, repeats, and a very long one.
    long = "tick " * 300_000 + "end"
    texts = [None, "", " \n ", "a a a a a", "go\u00a0on go\u00a0on\tgo\u00a0on go\u00a0on\ngo\u00a0on  go\u00a0on", "to be or to be or to be or to be or not", long, long]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, "", "x")]
    got = pr.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert [[tuple(r) for r in row.runs] for row in got] == [
        [], [], [], [], [(0, 6, 1)], [(0, 12, 3)], [(0, 300_000, 1)], [(0, 300_000, 1)], [],
    ]
    assert [row.collapsed for row in got] == ["", "", "", "a a a a a", "go\u00a0on", "to be or not", "tick end", "tick end", ""]
    assert pr.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
