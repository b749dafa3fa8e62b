"""The trie of conversations against one built in plain Python. All turns are made up."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

from tidewater.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth long"


def plain_turns(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def plain_trie(convs):
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted((min(own), len(path), min(members[path[:-1]]) if path else -1, len(own), children[path], leaves[path],
                   saved[path], hashlib.sha256(",".join(str(c) for c in sorted(own) if len(convs[c]) == len(path)).encode()).hexdigest())
                  for path, own in members.items())


def found(df):
    return sorted(tuple(-1 if x is None else x for x in row) for row in df.collect())


def made_up():
    rng = random.Random(5)
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", rng.choice(("yes", "nö", ""))) for c in range(-3, 60)
            for t in range(rng.randrange(1, 7))]
    rows += [(c, 0, "user", "the same") for c in range(100, 140)]
    rows += [(200, None, None, None), (200, 3, None, "late"), (200, 3, "user", "late"), (200, 3, "user", "a"),
             (201, 0, "user", "yes"), (201, 0, "user", "yes"), (None, 0, "user", "lost"), (202, 0, "user", "long " * 100_000)]
    rows += [(c, t, "user", f"turn {t if t < split else c * 1000 + t}") for c, split in ((300, 14), (301, 12), (302, 14)) for t in range(90 + c % 3)]
    rng.shuffle(rows)
    return rows


def test_trie_matches_plain_python(spark):
    rows = made_up()
    table = spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA).repartition(4)
    turns = trie.digested_turns(table)
    assert found(trie.prefix_trie(turns)) == plain_trie(plain_turns(rows))


def test_shared_openings(spark):
    """Conversations take over the opening of another one, even if it is missing or shorter."""
    convs = plain_turns(made_up())
    forked = {c: convs.get(c - int(c % 5 if c >= 0 else -(-c % 5)), [])[:h] + turns[h:]
              for c, turns in convs.items() for h in [zlib.crc32(str(c).encode()) % 9]}
    table = spark.createDataFrame([(*r, "x", 9) for r in made_up()], SCHEMA)
    turns = trie.share_openings(trie.digested_turns(table))
    assert found(trie.prefix_trie(turns)) == plain_trie(forked)


def test_copies_in_several_blocks(spark, monkeypatch):
    """Ids of a large group of copies are digested block by block, in order."""
    monkeypatch.setattr(trie, "BLOCK", 7)
    ids = random.Random(1).sample(range(-40, 200), 150)
    table = spark.createDataFrame([(c, 0, "user", "hello") for c in ids], "conv_id long, turn long, role string, text string")
    leaf = trie.prefix_trie(trie.digested_turns(table)).where("depth = 1").first()
    assert leaf.ends_sha256 == hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    assert trie.prefix_trie(trie.digested_turns(table.limit(0))).count() == 0
