import hashlib
from collections import defaultdict

import pytest

from pricewise.llm.prefix_trie import NODE_COLUMNS, conversation_paths, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string"


def plain_trie(rows):
    """Every prefix of every conversation, compared with all conversations."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        parts = [below(child) for child in children[path]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    found = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((convs[0], len(path), parent, len(convs), len(children[path]), *below(path), digest))
    return found


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_nodes_equal_those_of_all_prefixes(spark, rng, partitions):
    # Made-up turns: few different ones, so that prefixes are shared across range cuts.
    rows = [(1, None, None, None, "x"), (2, 0, "user", "", "x"), (3, 1, "user", "a b", "x"), (3, None, "user", "c", "x")]
    for conv in range(10, 400):
        talk = [rng.choice(["a b c", "d", "é è", " "]) for _ in range(rng.randint(1, 6))] if conv % 3 else ["the same", "long talk"] * 5
        rows += [(conv, k, ("user", "assistant")[k % 2], text, "x") for k, text in enumerate(talk)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = prefix_trie(conversation_paths(spark.createDataFrame(rows, SCHEMA)))
        assert found.columns == list(NODE_COLUMNS)
        got = sorted(map(tuple, found.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == sorted(plain_trie(rows), key=str)


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(5, []), (3, [])], "conv_id bigint, path array<struct<turn: binary, words: int>>")
    digest = hashlib.sha256(b"3,5").hexdigest()
    assert [tuple(r) for r in prefix_trie(paths).collect()] == [(3, 0, None, 2, 0, 1, 0, digest)]
    assert prefix_trie(paths.limit(0)).collect() == []
