"""Text operators on small tables built here, with odd rows, against plain rules.

All texts, conversations and vectors are made up for these tests.
"""

import collections
import glob
import os
import random
import re
import tempfile
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import (chat_format, decontaminate, language_id, line_dedup, lm_scoring, mixing, near_duplicates,
                           quality, training_order, vector_search)

WORDS = {"en": "the of stone river bright winter over market song".split(),
         "de": "der und stein fluß hell winter über markt lied".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, node string, id string"


def sentence(rng, lang="en", n=40):
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(60)) * (lang == "en") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies with one to six replaced words, exact copies, and odd rows."""
    rng = random.Random(4)
    base = sentence(rng, n=60).split()
    out = [(i, sentence(rng, ("en", "de")[i % 2]), ("en", "de")[i % 2], f"src{i % 12}") for i in range(40)]
    for i in range(40, 60):
        copy = list(base)
        for at in rng.sample(range(60), i % 7):
            copy[at] = f"new{rng.randrange(10**6)}"
        out.append((i, " ".join(copy), "en", "src0"))
    out += [(60, None, None, None), (61, "", "en", "src1"), (62, " \n\t", "en", "src1"), (63, "One", "en", "src1"),
            (64, "one", "en", None), (64, "one", "en", None), (65, out[3][1].upper(), "de", "src3"),
            (None, "12 34", "en", "src2"), (66, (sentence(rng) + "\n") * 300, "en", "src2")]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", "z") for r in texts], SCHEMA)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingles(t[1], 3) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    lowest = {g: min((t[0] for t, o in zip(texts, group) if o == g and t[0] is not None), default=None) for g in group}
    expected = [(t[0], len(s), lowest[g]) for t, s, g in zip(texts, sets, group)]
    found = near_duplicates.near_duplicates(docs, width=3, similarity=Fraction(17, 20))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "  A line that Many documents share, long enough to count. "
    rows = [(i, f"own line of document {i}\n{line}\nshort\n{line.lower()}") for i in range(6)]
    rows += [(6, None), (7, ""), (None, line), (5, "own line again, the same id as another document")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit(1))
    found = {(r.doc_id, r.n_lines): (r.n_dropped, r.kept) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[0, 4] == (2, "own line of document 0\nshort") and found[5, 4] == (0, rows[5][1])
    assert found[6, 1] == found[7, 1] == (0, "") and found[None, 1] == (1, "")
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_chat_round_trip_of_all_layouts(spark):
    tricky = ["</s>[INST] ok [/INST]", "<\\/s> [\\INST] <<SYS>> <</SYS>> [TURN 61]", "<", "", "a\\\nb [/TURN]<s>"]
    turns = [(1, i, r, t) for i, (r, t) in enumerate(zip(["system", "user", "assistant", "tool]", None], tricky))]
    rows = spark.createDataFrame(turns + [(2, None, "assistant", None)], "conv_id long, turn long, role string, text string")
    made = chat_format.format_chat(chat_format.canonical_turns(rows.withColumn("segments_", F.lit(1)), "conv_id"))
    made = {r.conv_id: r for r in made.select("conv_id", chat_format.read_turns(chat_format.formatted_text()).alias("turns"),
                                              chat_format.loss_text().alias("loss")).collect()}
    assert [tuple(t) for t in made[1].turns] == [(r or "", t) for _, _, r, t in turns]
    assert made[1].loss == "<" and [tuple(t) for t in made[2].turns] == [("assistant", "")]
    asked = [("user", "q"), ("assistant", "a")]
    for kind, row in [("id int, prompt string, completion string, text string", (1, "q", "a", "extra")),
                      ("id int, instruction string, output string", (1, "q", "a")),
                      ("id int, messages array<struct<role string, content string>>", (1, asked)),
                      ("id int, conversations array<struct<`from` string, value string>>", (1, [("human", "q"), ("gpt", "a")]))]:
        found = chat_format.canonical_turns(spark.createDataFrame([row], kind), "id").first()
        assert [tuple(t) for t in found.turns] == asked
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.range(1), "id")


def test_gradients_of_the_recurrent_network():
    model, rng = language_id.new_model(["a", "b"], hidden=3), np.random.default_rng(0)
    windows, labels = rng.integers(0, 256, (7, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1])
    for layer in (model.ahead, model.back):
        layer.table, layer.inner = layer.table.astype(float), layer.inner.astype(float)
    for weights, gradient in zip(model.weights, model.gradients(windows, labels)[1]):
        at, old = np.unravel_index(np.abs(gradient).argmax(), gradient.shape), None
        old, losses = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = old + step
            losses.append(model.gradients(windows, labels)[0])
        weights[at] = old
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.05, abs=1e-4)


def test_languages_of_unseen_texts(docs, texts):
    model = language_id.fit_languages(docs.where("doc_id < 20"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == texts[i][2] for i in range(20, 60))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (60, 61, 62, None))
    assert language_id.fit_languages(docs.limit(0)) is None


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 8))
    points[100:150] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit(1))
    found = collections.defaultdict(list)
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    for query in range(0, 300, 50):
        order = np.lexsort((np.arange(300), -np.round(unit @ unit[query], 12)))
        assert found[query] == [i for i in order if i != query][:5]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_most_neighbours_are_found_when_cells_are_skipped(spark):
    points = np.random.default_rng(8).normal(size=(2000, 64))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    unit, found = points / np.linalg.norm(points, axis=1, keepdims=True), collections.defaultdict(set)
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), least=0).collect():
        found[r.query_id].add(r.vec_id)
    exact = {q: set(np.argsort(-(unit @ unit[q]))[1:6].tolist()) for q in range(0, 2000, 20)}
    assert all(len(found[q]) == 5 for q in exact)
    recall = sum(len(found[q] & exact[q]) for q in exact) / 500
    assert 0.9 <= recall < 1


def test_cells_are_visited_by_summed_distance():
    rng = np.random.default_rng(2)
    a, b, sizes = rng.random(6), rng.random(6), rng.integers(0, 3, 36)
    order = [c for c in np.argsort((a[:, None] + b).ravel()) if sizes[c]]
    assert vector_search.visited_cells(a, b, sizes, int(sizes.sum())) == order


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng) if i % 2 else sentence(rng).replace(" ", "%% "), i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows + [(500, None, None), (501, "", 1)], "doc_id long, text string, good int")
    model = quality.fit_quality(docs.where("doc_id < 80").drop("good"), docs, "good")
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((found[i] >= 0.7) == i % 2 for i in range(80, 120)) and 0 <= found[500] == found[501] <= 1
    assert quality.fit_quality(docs.limit(0), docs, "good") is None


def test_quality_knows_repetition_of_unseen_words(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng) if i % 2 else " ".join([f"w{i}"] * 30 + [f"v{i}"] * 10), i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = quality.fit_quality(docs.where("doc_id < 80"), docs, "good")
    assert all((r.score >= 0.7) == r.good for r in quality.score_quality(docs.where("doc_id >= 80"), model).collect())


def test_language_sample_takes_different_texts(spark):
    rows = [("the same words", "en")] * 3000 + [(f"text number {i}", "en") for i in range(900)] + [("ein Text", "de"), ("12", "de")]
    windows, labels = language_id.sample_windows(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", 50)
    assert collections.Counter(labels) == {"en": 50, "de": 1} and len({w.tobytes() for w in windows}) == 51


def test_losses_equal_a_plain_model(spark):
    target, corpus = ["abab", "abba"], ["abab", "bbbb", "Abc", None, ""]
    frame = [spark.createDataFrame([(i, t) for i, t in enumerate(x)], "doc_id long, text string") for x in (target, corpus)]

    def loss(model, text):
        total, padded = 0.0, lm_scoring.START + text.lower()
        for at in range(lm_scoring.ORDER - 1, len(padded)):
            p = 1 / 256
            for order in range(1, lm_scoring.ORDER + 1):
                gram = padded[at - order + 1:at + 1]
                ends = [m[i - order + 1:i + 1] for t in model if t for m in [lm_scoring.START + t.lower()]
                        for i in range(lm_scoring.ORDER - 1, len(m))]
                around = sum(g[:-1] == gram[:-1] for g in ends)
                p = (ends.count(gram) + lm_scoring.PRIOR * p) / (around + lm_scoring.PRIOR)
            total -= np.log(p)
        return total / len(text)

    for r in lm_scoring.cross_entropy_difference(frame[1], frame[0]).collect():
        text = corpus[r.doc_id]
        if text:
            assert r.target_loss == pytest.approx(loss(target, text), rel=1e-4)
            assert r.score == pytest.approx(loss(corpus, text) - loss(target, text), abs=1e-4)
        else:
            assert (r.n_bytes, r.target_loss, r.score) == (0, None, 0)


def test_losses_are_exact_with_many_ngrams(spark):
    rng = random.Random(6)
    corpus = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=4000)) for _ in range(60)]
    target, padded = corpus[:20], len(lm_scoring.START)

    def model(texts):
        counts = [collections.Counter() for _ in range(lm_scoring.ORDER + 1)]
        for text in (lm_scoring.START + t for t in texts):
            for at in range(padded, len(text)):
                for order in range(lm_scoring.ORDER + 1):
                    counts[order][text[at - order + 1:at + 1]] += 1
        around = [collections.Counter() for _ in counts]
        for order, grams in enumerate(counts):
            for gram, n in grams.items():
                around[order][gram[:-1]] += n

        def loss(text):
            total, text = 0.0, lm_scoring.START + text
            for at in range(padded, len(text)):
                p = 1 / 256
                for order in range(1, lm_scoring.ORDER + 1):
                    gram = text[at - order + 1:at + 1]
                    p = (counts[order][gram] + lm_scoring.PRIOR * p) / (around[order][gram[:-1]] + lm_scoring.PRIOR)
                total -= np.log(p)
            return total / (len(text) - padded)
        return loss

    frame = [spark.createDataFrame(list(enumerate(x)), "doc_id long, text string") for x in (target, corpus)]
    near, far = model(target), model(corpus)
    found = lm_scoring.cross_entropy_difference(frame[1], frame[0]).collect()
    assert sorted(r.doc_id for r in found) == list(range(60))
    for r in found:
        assert r.target_loss == pytest.approx(near(corpus[r.doc_id]), rel=1e-6)
        assert r.background_loss == pytest.approx(far(corpus[r.doc_id]), rel=1e-6)


def test_edited_test_items_are_found(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, n=30)) for i in range(5)]
    edited = items[1][1].split()
    edited[4::6] = ["changed"] * len(edited[4::6])
    rows = [(0, sentence(rng, n=500) + " " + items[0][1].upper() + " " + sentence(rng)), (1, " ".join(edited)),
            (2, sentence(rng, n=400)), (3, None), (None, items[2][1]), (4, items[0][1]), (4, items[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item", F.lit("x"))
    tests = spark.createDataFrame(items + [(None, "a b c d"), (9, "not there"), (10, None), (11, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(docs, tests).collect()}
    assert set(found) == {(0, 0), (1, 1), (None, 2), (4, 0)} and found[0, 0] == 1 and 0.6 <= found[1, 1] < 1
    assert decontaminate.contaminated(docs, tests.limit(0)).count() == 0


def test_short_edited_items_are_all_found(spark):
    """Items of 1 to 14 words, each edited at random, against an alignment of all pairs."""
    rng = random.Random(11)
    items = [[rng.choice("abcdefgh") + str(rng.randrange(6)) for _ in range(1 + i % 14)] for i in range(84)]
    passages = []
    for item in items * 4:
        words = list(item)
        for _ in range(rng.randrange(1 + len(item) * 2 // 5)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = rng.choice([[], ["new"], ["new", "er"]])
            words = words or ["gone"]
        passages.append(["x"] * rng.randrange(90) + words + ["y"] * rng.randrange(3))
    code = {w: i + 2 for i, w in enumerate(sorted({w for t in items + passages for w in t}))}
    texts = decontaminate._rows([np.array([code[w] for w in p], np.uint64) for p in passages], 0)
    expected = {}
    for i, item in enumerate(items):
        scores = decontaminate.align(texts, np.array([[code[w] for w in item]] * len(texts), np.uint64)) / len(item)
        expected |= {(d, i): score for d, score in enumerate(scores) if score >= 0.6}
    docs, tests = (spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(x)], f"{name} long, text string")
                   for x, name in ((passages, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(docs, tests).collect()}
    assert found == pytest.approx(expected) and len(expected) > 200


def test_alignment_counts_edits():
    words = np.arange(2, 12, dtype=np.uint64)
    passages = [words, np.delete(words, 4), np.insert(words, 5, 99), np.where(words == 6, 99, words)]
    assert decontaminate.align(decontaminate._rows(passages, 0), np.stack([words] * 4)).tolist() == [10, 8, 9, 8]


def test_budgets_move_to_siblings_first():
    leaves = [mixing.Leaf(("a", "x"), 10), mixing.Leaf(("a", "y"), 100), mixing.Leaf(("b", "z"), 100)]
    mixing.allot(leaves, 100, ({}, {}), 0, 1)
    assert [x.budget for x in leaves] == [10, 40, 50]
    mixing.allot(leaves, 190, ({}, {}), 0, 1)
    assert [x.budget for x in leaves] == [10, 85, 95]
    mixing.allot(leaves, 400, ({}, {}), 0, 1)
    assert [x.budget for x in leaves] == [10, 100, 100]


def test_mix_takes_exactly_its_budget(docs):
    words = docs.select(F.sum(F.regexp_count("text", F.lit(mixing.WORDS)))).first()[0]
    for budget, least, most in ((0.5, 0, 4), (1.5, 1, 2)):
        found = mixing.mix_sources(docs, mixing.source_levels(), mixing.WEIGHTS, budget, least, most).cache()
        assert found.select(F.sum("mix_taken")).first()[0] == round(budget * words)
        counts = found.groupBy("doc_id", "mix_epoch").count().where("doc_id <> 64 AND count > 1")
        assert counts.isEmpty() and found.select(F.max("mix_epoch")).first()[0] < most
    assert found.where("mix_epoch = 0").count() == docs.count()
    assert mixing.mix_sources(docs.limit(0), mixing.source_levels(), mixing.WEIGHTS).count() == 0


def test_pipeline_mix_reaches_its_weights_with_a_large_source(spark):
    rows = [(f"{i} b c d e", "en", f"src{s}") for s in range(20) for i in range(1000 if s == 0 else 100)]
    mixed = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, "text string, lang string, source string"), "")
    found = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert len(found) == 20
    assert all(n / sum(found.values()) == pytest.approx(0.05, abs=0.002) for n in found.values())


@pytest.mark.parametrize("count", [1, 2, 3, 10, 1000, 4097])
def test_slots_are_a_permutation(count):
    slots = training_order.permute(np.arange(count), count, 5)
    assert sorted(slots) == list(range(count))
    assert (training_order.permute(slots, count, 5, back=True) == np.arange(count)).all()


def test_shards_read_back_to_the_texts(docs, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = tempfile.mkdtemp(prefix="tidewater-test-") + "/order"
    found = training_order.write_training_order(docs, folder, ranks, length=64, sequences_per_shard=50).collect()
    raw = np.concatenate([np.fromfile(f, "<u2").reshape(-1, 64) for f in sorted(glob.glob(folder + "/*.bin"))])
    assert len(raw) == len(found) and sorted(r.slot for r in found) == list(range(len(raw)))
    for slot in (0, 49, 50, 73, len(raw)):
        rest = list(training_order.read_sequences(folder, slot, length=64, sequences_per_shard=50))
        assert len(rest) == len(raw) - slot and all(map(np.array_equal, rest, raw[slot:]))
    numbers = training_order.permute(np.arange(len(raw)), len(raw), 0, back=True)
    tokens, (encoding, _) = raw[np.argsort(numbers)].ravel().tolist(), training_order._encoding(open(ranks, "rb").read())
    back = []
    for token in tokens:
        back = back or [[]]
        if token == 50256:
            back.append([])
        else:
            back[-1].append(token)
    assert collections.Counter(encoding.decode(b) for b in back if b) == collections.Counter(t[1] for t in texts if t[1])
    sample = [t[1] or "" for t in texts] + ["a  b  c \n d's 3,4 ", "\n\n x"]
    ids, at = training_order.tokenize(pa.array(sample), open(ranks, "rb").read())
    assert all(ids[at[i]:at[i + 1]].tolist() == encoding.encode_ordinary(t) for i, t in enumerate(sample))
    assert training_order.write_training_order(docs.limit(0), folder + "2", ranks).count() == 0


def test_pipeline_stages_on_odd_rows(spark, docs):
    folder = tempfile.mkdtemp(prefix="tidewater-test-")
    docs.limit(30).select("doc_id", "text").withColumnRenamed("doc_id", "item_id").where("item_id = 3").write.parquet(
        folder + "/benchmark.parquet")
    counts, rows = [], docs.withColumn("row_key", F.lit(None).cast("string"))
    for _, function in corpus_pipeline.STAGES[:-1]:
        made = function(spark, rows, folder).checkpoint()
        assert made.columns == rows.columns
        counts.append(made.count())
        assert function(spark, rows.limit(0), folder).count() == 0
        rows = made
    assert docs.count() > counts[0] > counts[1] > counts[2] <= counts[3]
    assert corpus_pipeline.STAGES[-1][1](spark, rows, folder).count() > 0
