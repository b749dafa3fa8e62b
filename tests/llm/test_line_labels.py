"""Line marks and counts against plain Python. All texts are made up for the test."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import line_labels as rules

SPACES = r"\x20\x09-\x0D"


def plain_counts(text):
    text = text or ""
    words = re.findall(f"[^{SPACES}]+", text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(f"[^{SPACES}]", line):
            again += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_counts_match_plain_python():
    rng = random.Random(2)
    texts = ["".join(rng.choice(("a ", "B ", "é", "# ", "\n", " \n", "\t", "one two three\n", "$|")) for _ in range(rng.randrange(60)))
             for _ in range(300)] + [None, "", "\n", "x", "x\n", "x\nx", "a b c a b c", "a b a b a b"]
    _, counts = rules.read_lines(pa.array(texts))
    assert list(zip(*(counts[name].tolist() for name in rules.COUNTS))) == [plain_counts(t) for t in texts]


def test_marks_and_gradients_match_all_sequences():
    rng = np.random.default_rng(3)
    traits, sequence = rng.normal(size=(12, 3)), np.repeat([4, 5, 6, 7], [5, 1, 2, 4])
    model = rules.LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    best = []
    for own in np.unique(sequence):
        scores = traits[sequence == own] @ model.weights
        best += max(itertools.product((0, 1), repeat=len(scores)), key=lambda marks: scores @ marks + sum(
            model.steps[pair] for pair in zip(marks, marks[1:])))
    assert model.marks(traits, sequence).tolist() == best

    marks = rng.integers(0, 2, 12)
    _, *slopes = rules.gradients(model, traits, sequence, marks)
    for x, slope in zip((model.weights, model.steps), slopes):
        for at in np.ndindex(x.shape):
            x[at] += 1e-5
            above = rules.gradients(model, traits, sequence, marks)[0]
            x[at] -= 2e-5
            below = rules.gradients(model, traits, sequence, marks)[0]
            x[at] += 1e-5
            assert slope[at] == pytest.approx((above - below) / 2e-5, abs=1e-5)


def prose(rng, lines):
    return [" ".join(rng.choice("river stone winter market song bright old".split()) + rng.choice("abcdefgh")
                     for _ in range(rng.randrange(8, 15))) + "." for _ in range(lines)]


def menu(rng, lines):
    return [" | ".join(f"{rng.choice('Home Login Cart Help News'.split())}{rng.randrange(99)}" for _ in range(5)) for _ in range(lines)]


def test_boilerplate_is_marked_in_other_texts(spark):
    rng = random.Random(6)
    rows = [(i, "\n".join(prose(rng, 12) if i % 3 else menu(rng, 12)), "x", 1) for i in range(120)]
    rows += [(200, "\n".join(prose(rng, 9) + menu(rng, 4)), "x", 1), (201, "\n".join(prose(rng, 2) + menu(rng, 30)), "x", 1),
             (202, None, "x", 1), (203, "", None, None), (204, "\n".join(prose(rng, 60_000)), "x", 1), (None, "one", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, boilerplate string, n_words long").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(90, None), (500, 1), (None, 0)], "doc_id long, quality int")
    model = rules.fit_line_labels(docs, labels, "quality")
    found = {r.doc_id: r for r in rules.apply_rules(rules.label_lines(docs, model)).collect()}
    assert all(found[i].kept == (i % 3 > 0) for i in range(120))
    assert found[200].kept and found[200].boilerplate == [9, 10, 11, 12]
    assert not found[201].kept and not found[201].base_failed
    assert found[202].base_failed and found[203].content_share == 0 and found[None].n_words == 1
    assert found[204].boilerplate == []


def test_without_labels_every_line_is_content(spark):
    docs = spark.createDataFrame([(1, "| a |\n" * 30)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rules.fit_line_labels(docs, labels, "quality") is None
    assert rules.label_lines(docs, None).first().content_share == 1
    assert rules.label_lines(docs.limit(0), None).count() == 0
