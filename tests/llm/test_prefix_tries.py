"""Prefix tries against plain dictionaries of prefixes. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from firnline.llm import prefix_tries

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, node string, path int"


def brute_force(conversations):
    members, ends, last = defaultdict(list), defaultdict(list), {(): ""}
    for key, turns, *_ in conversations:
        if key is None:
            continue
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(key)
        for d in range(len(path) + 1):
            members[path[:d]].append(key)
            last[path[:d]] = path[d - 1][1] if d else ""
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        return [path] + [q for child in children[path] for q in below(child)]

    out = []
    for path, held in members.items():
        tree = below(path)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        out.append((min(held), len(path), min(members[path[:-1]]) if path else None, len(held), len(children[path]),
                    sum(not children[q] for q in tree),
                    sum((len(members[q]) - 1) * len(last[q].encode()) for q in tree), digest))
    return sorted(out, key=str)


def invented():
    draw = random.Random(4)
    rows = []
    for i in range(300):
        length = draw.choice([0, 1, 2, 3, 5, 8])
        turns = [(draw.choice(["user", "assistant", None]), draw.choice(["hi", "é ü", "", None, "no"]))
                 for _ in range(length)]
        rows.append((draw.randrange(-200_000, 200_000), turns, "x", i))
    rows += [(1_000_000 + i, [("user", "the same"), ("assistant", "every time")], None, None) for i in range(200)]
    rows += [(7, [("user", str(i % 50)) for i in range(60)], None, None), (8, None, None, None),
             (9, [("user", str(i % 50)) for i in range(55)], None, None), (9, [("user", "0")], None, None),
             (None, [("user", "lost")], None, None)]
    return rows


@pytest.mark.parametrize("shard_turns", [1, 7, prefix_tries.SHARD_TURNS])
def test_nodes_equal_a_dictionary_of_prefixes(spark, shard_turns):
    rows = invented()
    got = prefix_tries.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), shard_turns=shard_turns).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_no_conversations_and_none_with_turns(spark):
    assert prefix_tries.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(3, [], None, None), (2, None, None, None)]
    assert [tuple(r) for r in prefix_tries.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()] == brute_force(rows)


def test_double_arrays_find_exactly_the_stored_paths():
    draw = random.Random(1)
    paths = sorted({tuple(draw.randrange(12) for _ in range(draw.randrange(1, 6))) for _ in range(200)})
    starts = np.cumsum([0] + [len(p) for p in paths])
    base, check, states = prefix_tries.pack(np.concatenate([np.array(p) for p in paths]), starts)
    stored = {p[:d] for p in paths for d in range(len(p) + 1)}
    found = {p: prefix_tries.find(base, check, p) for p in stored}
    assert min(found.values()) == 0 and len(set(found.values())) == len(stored)
    assert [found[p] for p in paths] == [states[e - 1] for e in starts[1:]]
    tried = [tuple(draw.randrange(-1, 14) for _ in range(draw.randrange(1, 6))) for _ in range(2000)]
    assert all((prefix_tries.find(base, check, p) >= 0) == (p in stored) for p in tried)
