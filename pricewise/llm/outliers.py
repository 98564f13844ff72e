"""Quality rules: text statistics, plain limits, and robust multivariate outliers.

Each group of documents (language and source) gets a minimum-covariance-determinant estimate of
centre and spread: from several starts, the documents nearest to the centre define the next
estimate, and the start with the smallest determinant counts, so strange documents have no say in what
is usual.  Documents whose Mahalanobis
distance is beyond what usual documents reach are rejected.  Everything is column expressions and
aggregates; covariance matrices are factorised as expressions too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import prepare_session

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
GROUP = ("lang", "source")
TRAITS = ("word_length", "symbols", "repeats", "capitals")
CORE_SHARE = 0.75  # of each group, the documents that define what is usual
STARTS = 3
MOST_STEPS = 12
LEAST_FALL = 0.01
PAIRS = [(i, j) for i in range(len(TRAITS)) for j in range(i + 1)]
# Covariance of the nearest 75 % of four-dimensional normal data is too small by this factor.
CORE_FACTOR = 1.49
# Squared distance beyond which a document is rejected; normal data exceed it once in ten million.
MOST_DISTANCE = 38.0
# Standard deviation added to each trait, so that traits that are constant in a group tolerate
# small differences.
LEAST_SPREAD = {"word_length": 0.08, "symbols": 0.04, "repeats": 0.12, "capitals": 0.05}

_SPACES = "\t\n\x0b\f\r"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur twice or more in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    windows = F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, WINDOW_WORDS)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def places(ordered: Column) -> Column:
            def twin(entry: Column, k: Column) -> Column:
                same = [F.coalesce(F.get(ordered, at)["h"] == entry["h"], F.lit(False)) for at in (k - 1, k + 1)]
                return F.when(same[0] | same[1], entry["k"])

            return F.sort_array(F.array_compact(F.transform(ordered, twin)))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(
            _let(placed, places),
            start,
            lambda done, k: F.struct((done["n"] + F.least(F.lit(WINDOW_WORDS), k - done["last"])).alias("n"), k.alias("last")),
            lambda done: done["n"],
        )

    distinct = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW_WORDS, distinct).otherwise(F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, group columns, counts over each whole text and whether it fails a plain limit.

    Words are runs of characters other than ASCII white space.  Null texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, _SPACES, " " * len(_SPACES))) != "")

    def of_words(found: Column) -> Column:
        return F.struct(F.size(found).alias("n_words"), _repeated_words(found).alias("n_repeat_words"))

    space_free = F.length(F.translate(text, " " + _SPACES, ""))
    counts = docs.select(
        "doc_id",
        *GROUP,
        space_free.cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("bigint").alias("n_capitals"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
        _let(words, of_words).alias("w"),
    )
    counts = counts.select(
        "*", F.col("w.n_words").cast("bigint").alias("n_words"), F.col("w.n_repeat_words").cast("bigint").alias("n_repeat_words")
    ).drop("w")
    return counts.withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words")),
    )


def _traits() -> dict[str, Column]:
    """Statistics transformed so that usual documents spread about evenly around the centre."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
    }


def _factorised(start: int) -> list[Column]:
    """Pivots and factors of a start's covariance, eliminating one trait after the other, and its determinant."""
    size = len(TRAITS)
    rest = {(i, j): CORE_FACTOR * F.col(f"cov_{start}_{i}_{j}") + (LEAST_SPREAD[TRAITS[i]] ** 2 if i == j else 0.0) for i, j in PAIRS}
    found, pivots = [], []
    for k in range(size):
        pivots.append(rest[k, k])
        factors = {i: rest[i, k] / rest[k, k] for i in range(k + 1, size)}
        found += [pivots[k].alias(f"pivot_{start}_{k}"), *(factor.alias(f"factor_{start}_{i}_{k}") for i, factor in factors.items())]
        rest = rest | {(i, j): rest[i, j] - factors[i] * rest[j, k] for i in factors for j in factors if j <= i}
    return [*found, reduce(Column.__mul__, pivots).alias(f"determinant_{start}")]


def _squared_distance(start: int) -> Column:
    """Mahalanobis distance from a start's estimate, by forward substitution."""
    offsets, total = [F.col(t) - F.col(f"mean_{start}_{t}") for t in TRAITS], F.lit(0.0)
    for k in range(len(TRAITS)):
        total = total + offsets[k] * offsets[k] / F.col(f"pivot_{start}_{k}")
        offsets = offsets[: k + 1] + [offsets[i] - F.col(f"factor_{start}_{i}_{k}") * offsets[k] for i in range(k + 1, len(TRAITS))]
    return total


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Three starts per group: medians with the least spread, medians with the spread between quartiles, and
    the mean and covariance of all rows."""
    groups = rows.groupBy(*GROUP).agg(
        *(F.percentile_approx(t, [0.25, 0.5, 0.75]).alias(f"quartiles_{t}") for t in TRAITS),
        *(F.avg(t).alias(f"mean_2_{t}") for t in TRAITS),
        *(F.covar_pop(TRAITS[i], TRAITS[j]).alias(f"cov_2_{i}_{j}") for i, j in PAIRS),
    )
    medians = [F.col(f"quartiles_{t}")[1].alias(f"mean_{start}_{t}") for start in (0, 1) for t in TRAITS]
    # Quartiles of normal data lie 1.349 standard deviations apart.
    between = [F.pow((F.col(f"quartiles_{t}")[2] - F.col(f"quartiles_{t}")[0]) / 1.349, 2) for t in TRAITS]
    spreads = [F.lit(0.0).alias(f"cov_0_{i}_{j}") for i, j in PAIRS]
    spreads += [(between[i] if i == j else F.lit(0.0)).alias(f"cov_1_{i}_{j}") for i, j in PAIRS]
    return groups.select("*", *medians, *spreads)


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with the columns of their group; null is a group value like any other."""
    renamed = groups.withColumnsRenamed({name: f"_{name}" for name in GROUP})
    same = reduce(Column.__and__, [rows[name].eqNullSafe(renamed[f"_{name}"]) for name in GROUP])
    return rows.join(renamed, same).drop(*(f"_{name}" for name in GROUP))


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared robust distance of their ``TRAITS`` in their group.

    From each start, the ``CORE_SHARE`` of a group's rows nearest to an estimate give the next one, which
    never makes the determinant larger; this ends once no determinant falls by more than ``LEAST_FALL``.
    The start that ends with the smallest determinant counts.  The core of a group is found to within a
    hundredth of a percent of its documents.
    """
    starts = range(STARTS)
    estimate = _first_estimates(rows).select("*", *(c for s in starts for c in _factorised(s))).checkpoint()
    for step in range(MOST_STEPS):
        near = _joined(rows, estimate).select(
            *GROUP, *TRAITS, *(_squared_distance(s).alias(f"distance_{s}") for s in starts), *(f"determinant_{s}" for s in starts)
        )
        limits = near.groupBy(*GROUP).agg(*(F.percentile_approx(f"distance_{s}", CORE_SHARE).alias(f"limit_{s}") for s in starts))
        core = _joined(near, limits.checkpoint())

        def within(start: int, trait: str) -> Column:
            return F.when(F.col(f"distance_{start}") <= F.col(f"limit_{start}"), F.col(trait))

        estimate = core.groupBy(*GROUP).agg(
            *(F.avg(within(s, t)).alias(f"mean_{s}_{t}") for s in starts for t in TRAITS),
            *(F.covar_pop(within(s, TRAITS[i]), within(s, TRAITS[j])).alias(f"cov_{s}_{i}_{j}") for s in starts for i, j in PAIRS),
            *(F.max(f"determinant_{s}").alias(f"before_{s}") for s in starts),
        )
        estimate = estimate.select("*", *(c for s in starts for c in _factorised(s))).checkpoint()
        falls = [F.col(f"determinant_{s}") < (1 - LEAST_FALL) * F.col(f"before_{s}") for s in starts]
        # The first estimates are no covariances of a core, so only later steps can be compared.
        if step and estimate.where(reduce(Column.__or__, falls)).isEmpty():
            break
    least = F.least(*(F.col(f"determinant_{s}") for s in starts))
    distance = F.coalesce(*(F.when(F.col(f"determinant_{s}") == least, _squared_distance(s)) for s in starts))
    return _joined(rows, estimate).select(*rows.columns, distance.alias("distance"))


def quality_rules(docs: DataFrame, most_distance: float = MOST_DISTANCE) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Documents that fail a plain limit (fewer than ``LEAST_WORDS`` words, or more than
    ``MOST_REPEATED`` of them in repeated windows) are rejected and do not shape the estimates;
    the others are kept within ``most_distance`` of their group.  Null languages and sources are
    groups of their own; a group of one document is usual by definition.  Repeated rows give
    repeated rows; other columns are ignored.
    """
    prepare_session(docs.sparkSession)
    counts = text_statistics(docs).checkpoint()
    passed = counts.where("not base_failed").withColumns(_traits())
    judged = robust_distances(passed).withColumn("kept", F.col("distance") <= most_distance).drop(*TRAITS)
    failed = counts.where("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(failed)
