import itertools

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pricewise.llm import components, simhash
from tests.llm.conftest import ODD_ROWS, SCHEMA, prose


def plain_fingerprint(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(found[k : k + 3]) for k in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, radius):
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and root[a] < root[b]:
                root[b], changed = root[a], True
    return root


def test_groups_equal_all_pairs_comparison(spark, rng):
    rows = list(ODD_ROWS)
    for k in range(40):
        text = prose(rng, "en", rng.randint(1, 400))
        rows += [(3 * k, text, "en", "a"), (3 * k + 1, text.replace(" ", "\n", 2), None, "b")]
        rows.append((3 * k + 2, text + " tail", "en", None))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("fingerprint", F.lit("theirs"))
    found = simhash.near_duplicate_groups(docs).collect()
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    expected = smallest_reachable(prints, 2)
    assert len(found) == len(rows)
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] and r.component_id == expected[r.doc_id] for r in found)
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_links_join_exactly_what_is_near(spark, rng):
    values = [rng.getrandbits(64) for _ in range(60)]
    for value in list(values):  # chains of near values, so that groups are wider than the radius
        for _ in range(4):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.append(value)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    for segments in (4, 8):
        links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 2, segments)
        roots = {r.node % (1 << 64): r.root for r in components.connected_components(links).collect()}
        expected = smallest_reachable(dict(enumerate(sorted(set(values)))), 2)
        ordered = sorted(set(values))
        for a, b in itertools.combinations(range(len(ordered)), 2):
            same = ordered[a] in roots and roots[ordered[a]] == roots.get(ordered[b])
            assert same == (expected[a] == expected[b])


def test_components_of_chains_and_hubs(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 200), (300, 200)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 160)} | {300: 200, 200: 200}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(docs).count() == simhash.keep_first_of_each_group(docs).count() == 0


def test_null_and_repeated_ids_lose_no_text(spark):
    texts = ["one two three four five six", "a quite different text of other words", "yet another body, unlike them"]
    rows = [(None, texts[0], "en", "a"), (None, texts[1], "en", "a"), (1, texts[2], "en", "a"), (1, texts[1] + " here now", "en", "a")]
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumns({n: F.lit("x") for n in ("id", "entry", "copy", "doc", "first")})
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in rows)
