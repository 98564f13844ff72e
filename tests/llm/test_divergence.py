import re
from collections import Counter, defaultdict

import numpy as np

from pricewise.llm import divergence
from tests.llm.conftest import ODD_ROWS, SCHEMA, prose


def plain_divergence(rows, least_documents, top):
    """The same audit term by term, with Python's whole numbers."""
    documents, uses = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        documents[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
    found = []
    for (lang, source), own in uses.items():
        kept = [t for t, n in documents[lang].items() if n >= least_documents]
        others = {s: c for (l, s), c in uses.items() if l == lang}

        def share(counter, term):
            return 1 + 10**9 * (counter[term] + 1) // (sum(counter[t] for t in kept) + len(kept))

        def price(p, q):
            return (p - q) ** 2 // q

        pairs = [(s, sum(price(share(own, t), share(c, t)) for t in kept)) for s, c in others.items() if s != source]
        everything = sum(others.values(), Counter())
        terms = [(t, price(share(own, t), share(everything, t))) for t in kept if own[t] and share(own, t) > share(everything, t)]
        for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
            found += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return found


def test_audit_equals_a_term_by_term_one(spark, rng, monkeypatch):
    rows = [*ODD_ROWS, (1, "İstanbul ſ K É_é a\x7fb", "tr", "z"), (2, "only once", "tr", "")]
    rows += [(10 + k, prose(rng, lang, rng.randint(1, 60)), lang, rng.choice("abc")) for k in range(60) for lang in ("en", "fr")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as term", "0 as uses", "0 as rank")
    expected = sorted(plain_divergence(rows, 3, 20), key=str)
    for shard_terms in (divergence.SHARD_TERMS, 16):
        monkeypatch.setattr(divergence, "SHARD_TERMS", shard_terms)
        found = divergence.source_divergence(docs, top_terms=20)
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_trees_share_equal_subtrees_and_price_them_exactly():
    counts = np.array([[0, 0, 0, 0, 3, 0], [0, 0, 0, 0, 3, 0], [5, 0, 5, 0, 0, 2**40]])
    roots, leaves, levels = divergence.count_trees(counts)
    assert roots[0] == roots[1] != roots[2] and leaves.tolist() == [-1, 0, 3, 5, 2**40]
    assert len(levels[0][0]) == 5  # the pairs (0, 0), (3, 0), (5, 0), (0, 2^40) and the filling
    totals = counts.sum(1) + counts.shape[1]
    p = [[1 + 10**9 * (c + 1) // int(n) for c in row] for row, n in zip(counts.tolist(), totals)]
    expected = [[sum((a - b) ** 2 // b for a, b in zip(one, other)) for other in p] for one in p]
    assert divergence.tree_differences(counts, totals).tolist() == expected
