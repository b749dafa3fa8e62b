"""Spelling variants against all pairs of words. All texts are made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from tidewater.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long, key long"


def edits_apart(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1:] or len(a) == len(b) and a[start + 1:] == b[start + 1:])


def counted(texts, every):
    found = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if every and h % every == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            found[run] += len(run) >= 7
    return {word: n for word, n in found.items() if n >= 2}


def grouped(counts, times=10):
    near = {a: [b for b in counts if edits_apart(a, b)] for a in counts}
    best = {a: min(others, key=lambda b: (-counts[b], b)) for a, others in near.items() if others}
    form = {a: b for a, b in best.items() if counts[b] >= times * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {a: (form.get(a), root(a), counts[a], len(near[a]), counts.get(form.get(a))) for a in counts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    stems = ["".join(rng.choice("abeÉésÿt") for _ in range(rng.randrange(7, 12))) for _ in range(12)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice((3, 40, 400))
        for _ in range(20):
            at = rng.randrange(len(stem))
            slip = stem[:at] + rng.choice(["", "a", "z", "éa"]) + stem[at + rng.randrange(2):]
            words += [slip, slip.upper() if slip.isascii() else slip] * rng.choice((1, 1, 4))
    rng.shuffle(words)
    rows = [(i, rng.choice(" \n,3Āı").join(words[i::30])) for i in range(30)]
    return rows + [(30, None), (31, ""), (None, "Straßenbahn straßenbahn"), (32, "nothing"), (32, "nothing"), (33, "aaaaaaaa aaaaaaaaa " * 2)]


@pytest.mark.parametrize("every", [None, 3])
def test_variants_match_all_pairs(spark, texts, every):
    docs = spark.createDataFrame([(*t, "x", 1, 2) for t in texts], SCHEMA).repartition(5)
    words = spelling.vocabulary(docs, slip_every=every)
    counts = counted(texts, every)
    assert {r.word: r.n for r in words.collect()} == counts
    found = {r.word: tuple(r[1:]) for r in spelling.spelling_variants(words).collect()}
    assert found == grouped(counts)
    assert len({r[1] for r in found.values()}) < len(found)


def test_forms_lead_to_the_last_one(spark):
    """A chain of four words, each ten times as frequent as the one before."""
    chain = [("aaaabbbb", 2), ("aaaabbbc", 20), ("aaaabbcc", 200), ("aaaabccc", 2000)]
    found = spelling.spelling_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.word: r.root for r in found} == dict.fromkeys([w for w, _ in chain], "aaaabccc")


def test_long_and_missing_words(spark):
    """Two words of 200,000 letters, one of them with a letter less."""
    docs = spark.createDataFrame([(1, "ab" * 100_000), (2, "ab" * 100_000), (3, ("ab" * 100_000)[1:] + " " + ("ab" * 100_000)[1:])],
                                 "doc_id long, text string")
    found = spelling.spelling_variants(spelling.vocabulary(docs)).collect()
    assert sorted((len(r.word), r.n_near) for r in found) == [(199_999, 1), (200_000, 1)]
    assert spelling.spelling_variants(spelling.vocabulary(docs.limit(0))).count() == 0
