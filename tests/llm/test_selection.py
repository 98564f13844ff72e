"""Language identification, mixing, quality rules and the quality classifier."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import language, mixing, outliers, quality
from pricewise.llm.batches import prepare_session
from tests.llm.conftest import ODD_ROWS, SCHEMA, SYLLABLES, prose


def test_languages_of_unseen_texts(spark, rng):
    rows = [(k, prose(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(8, 80)), lang, "a") for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_language_model(docs.where("doc_id % 2 = 0"), texts_per_language=60, landmarks_per_language=15)
    odd = spark.createDataFrame(ODD_ROWS, SCHEMA)
    found = docs.union(odd).withColumn("p", language.predict_language(F.col("text"), model)).collect()
    unseen = [r for r in found if r.doc_id % 2 and r.doc_id < 900]
    assert sum(r.p.language == r.lang for r in unseen) > 0.95 * len(unseen)
    assert all(0 <= r.p.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.p.language == "und"} == {901, 902, 903, 904}
    kept = language.keep_recognised(docs.union(odd))
    assert kept.columns == docs.columns and kept.where("doc_id < 900").count() == 400


def test_texts_in_no_language_of_the_corpus_are_dropped(spark, rng):
    rows = [(k, prose(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(8, 80)), lang, "a") for k in range(400)]
    short = [(500 + k, prose(rng, list(SYLLABLES)[k % 3], 1 + k % 4), None, "a") for k in range(60)]
    foreign = [
        "ภาษาไทยเป็นภาษาราชการของประเทศไทย", "今天天气很好，我们去公园散步。", "你好", "Сегодня хорошая погода, и мы идём гулять в парк.",
        "ภาษาไทย 123 (2020), the", "Dzisiaj jest ładna pogoda i idziemy z przyjaciółmi na spacer do parku.",
        "Bugün hava çok güzel ve arkadaşlarımızla birlikte parka yürüyüşe gidiyoruz.",
    ]
    docs = spark.createDataFrame(rows + short + [(900 + k, text, None, "a") for k, text in enumerate(foreign)], SCHEMA)
    assert {r.doc_id for r in language.keep_recognised(docs).collect()} == {r[0] for r in rows + short}
    found = docs.where("doc_id >= 900").select(language.predict_language(F.col("text"), language.fit_language_model(docs)).alias("p"))
    assert {r.p.score for r in found.collect()} == {0.0}


def test_no_labels_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a")], SCHEMA)
    assert language.keep_recognised(docs).count() == 0
    assert language.keep_recognised(docs.limit(0)).count() == 0


@pytest.mark.parametrize("budget", [0, 1, 17, 500, 4_321, 99_999, 10**7])
def test_counts_fit_the_budget(budget):
    rng = np.random.default_rng(budget)
    sizes, available = np.arange(0, 300, 3), rng.integers(0, 9, 100)
    taken = mixing.fit_counts(sizes, available, budget, table_words=600)
    assert (taken >= 0).all() and (taken <= available).all()
    reachable = min(budget, int((sizes * available).sum()))
    assert reachable - 2 <= (sizes * taken).sum() <= budget  # every size is a multiple of three


def test_mix_meets_its_targets(spark, rng):
    rows = [(k, "w " * rng.randint(1, 60), None, rng.choice(["a", "b", "c", "é", None])) for k in range(900)]
    rows += [(1000 + k, "same size here", None, "b") for k in range(300)] + ODD_ROWS
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("theirs"))
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.taken == r.copies * r["size"] <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    weights = dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2]))
    free, expected, left = set(weights), {}, 1.5 * sum(sizes.values())
    while True:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    expected |= {s: share * weights[s] for s in free}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= (1 if s != "a" else 30_000) for s in weights)  # "a" has two huge twins
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == sorted(map(str, found))
    mixed = mixing.repeat_by_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def plain_statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
    often = collections.Counter(windows)
    covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(8)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_rules(spark, rng):
    rows = []
    for k in range(300):
        text = prose(rng, "en", rng.randint(20, 200))
        text = re.sub(" ", "\n", text, count=3) + rng.choice(["", f"\n{text[:60]}\n{text[:60]}", " " + text])
        rows.append((k, text, "en", "a"))
    junk = [(500 + k, prose(rng, "en", 60).replace(" ", " %$# "), "en", "a") for k in range(20)]
    docs = spark.createDataFrame(rows + junk + ODD_ROWS, SCHEMA).withColumn("kept", F.lit("theirs"))
    found = outliers.quality_rules(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(found) == len(rows + junk + ODD_ROWS)
    for r in found:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == plain_statistics(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert not any(r.kept for r in found if 500 <= r.doc_id < 600)
    assert sum(r.kept for r in found if r.doc_id < 300 and not r.base_failed) >= 0.99 * sum(not r.base_failed for r in found if r.doc_id < 300)
    assert outliers.quality_rules(docs.limit(0)).count() == 0


def test_robust_distances_have_the_least_determinant(spark):
    """Made-up traits: two groups of normal rows, a fifth of one of them far away and close together."""
    random = np.random.default_rng(5)
    spread = np.array([[0.3, 0, 0, 0], [0.1, 0.2, 0, 0], [0, 0.1, 0.4, 0], [0.05, 0, 0, 0.25]])
    groups = {"a": random.normal(size=(2000, 4)) @ spread.T, "b": random.normal(size=(1500, 4)) @ spread.T + 3}
    groups["a"][:400] = random.normal(size=(400, 4)) * 0.01 + [2.0, 2.0, -2.0, 2.0]
    rows = [("en", name, k, *map(float, x)) for name, xs in groups.items() for k, x in enumerate(xs)]
    traits = spark.createDataFrame(rows, ["lang", "source", "row", *outliers.TRAITS])
    prepare_session(spark)
    found = {(r.source, r.row): r.distance for r in outliers.robust_distances(traits).collect()}
    least = np.diag([outliers.LEAST_SPREAD[t] ** 2 for t in outliers.TRAITS])
    for name, xs in groups.items():
        size, best = int(np.ceil(outliers.CORE_SHARE * len(xs))), None
        for _ in range(60):  # the textbook search: random small starts, each improved until it stays
            core = xs[random.choice(len(xs), 6, replace=False)]
            for _ in range(30):
                centre, covariance = core.mean(0), outliers.CORE_FACTOR * np.cov(core.T, ddof=0) + least
                distance = np.einsum("ij,jk,ik->i", xs - centre, np.linalg.inv(covariance), xs - centre)
                core = xs[np.argsort(distance)[:size]]
            if best is None or np.linalg.det(covariance) < best[0]:
                best = np.linalg.det(covariance), distance
        got = np.array([found[name, k] for k in range(len(xs))])
        np.testing.assert_allclose(got, best[1], rtol=0.1, atol=0.05)
    assert min(found["a", k] for k in range(400)) > outliers.MOST_DISTANCE


def test_quality_of_unseen_texts(spark, rng):
    rows = []
    for k in range(400):
        text, good = prose(rng, rng.choice(list(SYLLABLES)), rng.randint(20, 90)), int(rng.random() < 0.7)
        rows.append((k, text if good else rng.choice([text.upper() + "!!", re.sub(r"(\S+)", r"\1 \1 \1", text)]), good))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality_model(docs.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(i, t, None) for i, t, *_ in ODD_ROWS], docs.schema)
    found = docs.union(odd).withColumn("score", quality.quality_score(F.col("text"), model)).collect()
    unseen = [r for r in found if r.doc_id % 2 and r.quality is not None]
    assert sum((r.score >= 0.5) == r.quality for r in unseen) > 0.95 * len(unseen)
    assert all(0 <= r.score <= 1 for r in found)
    alone = quality.fit_quality_model(docs.limit(0))
    assert docs.limit(3).select(quality.quality_score(F.col("text"), alone).alias("s")).where("s = 0.5").count() == 3


def test_mix_leaves_columns_of_any_name_alone(spark):
    rows = [(k, "some words here " * (k % 5), "en", "ab"[k % 2]) for k in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({n: F.lit("theirs") for n in ("of", "last", "size", "copies", "order", "doc")})
    mixed = mixing.repeat_by_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select("of", "last", "size", "copies", "order", "doc").distinct().collect() == [("theirs",) * 6]


def test_large_plans_give_the_same_mix(spark, rng, monkeypatch):
    docs = spark.createDataFrame([(k, "w " * rng.randint(0, 30), None, rng.choice(["a", "b", None])) for k in range(300)], SCHEMA)
    mixed = mixing.mix_sources(docs)
    assert "BroadcastHashJoin" in mixed._jdf.queryExecution().toString()
    monkeypatch.setattr(mixing, "BROADCAST_PAIRS", 0)
    shuffled = mixing.mix_sources(docs)
    assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().toString()
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, mixed.collect()))
