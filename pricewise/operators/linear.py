"""Linear models fitted from one pass over the rows.

For ridge, one aggregate pass collects, per group, the row count and the sums of x, y, x*x', x*y and
y*y over complete rows.  That is 2 + 2p + p(p+1)/2 numbers per group whatever the row count,
so only feature-sized matrices reach the driver, where a (p+1) x (p+1) system is solved.
Because the sums add up, per-day sums can be rolled into any window of days without
reading the rows again (see the weekly backtest).

Solvers:

- ``ridge``: minimise SSE + alpha * sum(w^2) on features centred and divided by their
  population (ddof=0) or sample (ddof=1) deviation, intercept unpenalised; returned on the
  raw feature scale.
- ``least_squares``: ordinary least squares with intercept, from a QR factorisation; a feature that is
  a linear combination of the intercept and earlier features is aliased and gets None.

Models are stored as data: ``(position, term, coefficient)`` rows with position 0 the
intercept, so scoring is a single projection (``prediction_column``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import recipe
from pricewise.functions.features import is_complete

# Residual variance, as a share of its own, below which a column is a combination of earlier ones.
EXACT_TOLERANCE = 1e-14
# Variance, relative to the squared mean, below which a column is a constant.
LEAST_VARIATION = 1e-12
MERGE_TASKS = 16


def moment_names(p: int) -> dict[str, tuple[int, int]]:
    """The sums of a linear fit and their places in the products of (1, x_0 .. x_p-1, y) with itself."""
    names = {"n": (0, 0), "sy": (0, p + 1), "syy": (p + 1, p + 1)}
    names |= {f"sx_{i}": (0, i + 1) for i in range(p)}
    names |= {f"sxy_{i}": (i + 1, p + 1) for i in range(p)}
    return names | {f"sxx_{i}_{j}": (i + 1, j + 1) for i in range(p) for j in range(i, p)}


def moment_sums(df: DataFrame, features: Sequence[str], target: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sufficient statistics of complete rows per group (or one row overall).

    Each task adds up its rows by matrix products, a small matrix per group; Spark adds up the tasks.
    """
    groups, names = list(group_cols), moment_names(len(features))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, types = {}, []
        for batch in batches:
            keys, types = batch.columns[: len(groups)], batch.schema.types[: len(groups)]
            values = np.column_stack([np.ones(len(batch)), *(c.to_numpy(False) for c in batch.columns[len(groups) :])])
            codes = np.zeros(len(batch), np.int64)
            for key in keys:
                coded = key.dictionary_encode("encode")
                codes = codes * len(coded.dictionary) + coded.indices.to_numpy(False)
            order = np.argsort(codes, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
                if len(rows):
                    group, part = tuple(key[int(rows[0])].as_py() for key in keys), values[rows]
                    sums[group] = sums.get(group, 0) + part.T @ part
        if sums:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*sums), types)]
            columns += [pa.array([float(total[place]) for total in sums.values()]) for place in names.values()]
            yield pa.record_batch(columns, [*groups, *names])

    schema = T.StructType([*(df.schema[g] for g in groups), *(T.StructField(name, T.DoubleType()) for name in names)])
    parts = df.select(*groups, *[F.col(c).cast("double") for c in [*features, target]]).mapInArrow(add_up, schema)
    count = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")
    return parts.groupBy(*groups).agg(count, *[F.sum(name).alias(name) for name in names if name != "n"])


@dataclass
class Moments:
    """Centred statistics of one group."""

    n: int
    mean_x: np.ndarray
    mean_y: float
    cxx: np.ndarray  # centred cross-products, p x p
    cxy: np.ndarray  # centred x-y products, p
    cyy: float

    @classmethod
    def from_row(cls, row: Row | dict, p: int) -> "Moments":
        r = row.asDict() if isinstance(row, Row) else row
        n = int(r["n"] or 0)
        if n == 0:
            raise ValueError("no complete rows to fit on")
        sx = np.array([r[f"sx_{i}"] for i in range(p)], dtype=float)
        sxy = np.array([r[f"sxy_{i}"] for i in range(p)], dtype=float)
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"sxx_{i}_{j}"]
        mx = sx / n
        my = r["sy"] / n
        cxx = sxx - n * np.outer(mx, mx)
        cxy = sxy - n * mx * my
        cyy = r["syy"] - n * my * my
        return cls(n, mx, my, cxx, cxy, cyy)


@dataclass
class LinearModel:
    """Intercept and raw-scale coefficients; None marks an aliased (dropped) feature."""

    features: list[str]
    intercept: float | None
    coefficients: list[float | None]

    def rows(self) -> list[tuple[int, str, float | None]]:
        out = [(0, recipe.INTERCEPT, float(self.intercept))]
        out += [
            (i + 1, f, None if c is None else float(c))
            for i, (f, c) in enumerate(zip(self.features, self.coefficients))
        ]
        return out

    @classmethod
    def from_rows(cls, rows: Sequence[Row | tuple]) -> "LinearModel":
        ordered = sorted((tuple(r) for r in rows), key=lambda r: r[0])
        if not ordered or ordered[0][1] != recipe.INTERCEPT:
            raise ValueError("coefficient rows must start with the intercept at position 0")
        return cls([r[1] for r in ordered[1:]], ordered[0][2], [r[2] for r in ordered[1:]])


def _scales(m: Moments, ddof: int) -> np.ndarray:
    var = np.diag(m.cxx) / max(m.n - ddof, 1)
    sd = np.sqrt(np.clip(var, 0.0, None))
    sd[~(sd > 0)] = 1.0
    return sd


def ridge(m: Moments, features: Sequence[str], alpha: float, ddof: int = 0) -> LinearModel:
    """Ridge on standardised features with an unpenalised intercept, on the raw scale."""
    sd = _scales(m, ddof)
    zz = m.cxx / np.outer(sd, sd)
    zy = m.cxy / sd
    w = np.linalg.solve(zz + alpha * np.eye(len(sd)), zy)
    beta = w / sd
    return LinearModel(list(features), float(m.mean_y - m.mean_x @ beta), [float(b) for b in beta])


def glmnet_penalty(m: Moments, penalty: float) -> float:
    """Penalty on sample-standardised weights equal to a per-row ``penalty``: n * penalty / sd_pop(y)."""
    sd_y = np.sqrt(max(m.cyy / m.n, 0.0))
    if sd_y == 0:
        raise ValueError("the target is constant; the per-row penalty is undefined")
    return m.n * penalty / sd_y


def _add_to_triangle(triangle: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([triangle, rows]), mode="r")


def qr_triangle(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """The triangular factor of the matrix with a column of ones and then ``columns``.

    It keeps all that a least-squares fit needs, with the digits that sums of squares lose.  Each task
    reduces its rows to one small triangle; these are stacked and reduced again in ``MERGE_TASKS``
    tasks and then on the driver.
    """
    width = len(columns) + 1

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, width))
        for batch in batches:
            triangle = _add_to_triangle(triangle, np.column_stack([np.ones(len(batch)), *(c.to_numpy(False) for c in batch.columns)]))
        yield pa.record_batch({"triangle": [triangle.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, width))
        for batch in batches:
            for part in batch["triangle"].to_pylist():
                triangle = _add_to_triangle(triangle, np.frombuffer(part).reshape(-1, width))
        yield pa.record_batch({"triangle": [triangle.tobytes()]})

    parts = rows.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(reduce_rows, "triangle binary")
    merged = parts.repartition(MERGE_TASKS).mapInArrow(merge, "triangle binary").collect()
    last = next(merge(iter([pa.record_batch({"triangle": [bytes(row["triangle"]) for row in merged]})])))
    return np.frombuffer(last["triangle"][0].as_py()).reshape(-1, width)


def least_squares(rows: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """OLS with intercept over complete rows, which are read once.

    A feature that is exactly a linear combination of the intercept and earlier features, up to
    rounding, gets a None coefficient; nearly collinear ones are kept.
    """
    triangle = qr_triangle(rows, [*features, target])
    if len(triangle) == 0:
        raise ValueError("no complete rows to fit on")
    triangle = np.vstack([triangle, np.zeros((len(features) + 2 - len(triangle), len(features) + 2))])
    kept = []
    for j in range(1, len(features) + 1):
        spread = triangle[1 : j + 1, j] @ triangle[1 : j + 1, j]  # squared distance from the mean
        if spread > LEAST_VARIATION * triangle[0, j] ** 2 and triangle[j, j] ** 2 > EXACT_TOLERANCE * spread:
            kept.append(j)
    used = triangle[:, [0, *kept]]
    scale = np.linalg.norm(used, axis=0)
    found = np.linalg.lstsq(used / scale, triangle[:, -1], rcond=None)[0] / scale
    weights = dict(zip(kept, map(float, found[1:])))
    return LinearModel(list(features), float(found[0]), [weights.get(j + 1) for j in range(len(features))])


def prediction_column(model: LinearModel) -> Column:
    """intercept + sum(coef * feature) over non-None coefficients; NULL if the intercept is None or a
    used feature is NULL or NaN.  Literal coefficients keep full double precision."""
    used = [(f, c) for f, c in zip(model.features, model.coefficients) if c is not None]
    expr = F.lit(model.intercept).cast("double")
    for f, c in used:
        expr = expr + F.lit(float(c)) * F.col(f).cast("double")
    return F.when(is_complete([f for f, _ in used]), expr)


def model_weights(coefficients: DataFrame) -> DataFrame:
    """(run_id, weights): the coefficients of each stored model as one struct, with its ``intercept``."""

    def weight(term: str, name: str) -> Column:
        return F.max(F.when(F.col("term") == term, F.col("coefficient"))).alias(name)

    terms = [weight(recipe.INTERCEPT, "intercept"), *[weight(f, f) for f in recipe.FEATURES]]
    return coefficients.groupBy("run_id").agg(*terms).select("run_id", F.struct("intercept", *recipe.FEATURES).alias("weights"))


def weighted_sum(weights: str) -> Column:
    """Prediction, on its own target scale, that the model in a ``weights`` column gives a feature row.

    Features with a NULL weight are not used; NULL if a used feature is NULL or NaN.
    """
    total = F.col(f"{weights}.intercept")
    for feature in recipe.FEATURES:
        weight, value = F.col(f"{weights}.{feature}"), F.col(feature).cast("double")
        total = total + F.when(weight.isNull(), 0.0).when(~F.isnan(value), weight * value)
    return total


def _double_literal(value: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def prediction_sql(model: LinearModel) -> str:
    """The same prediction as SQL text (for stored views), with exact double literals."""
    used = [(f, c) for f, c in zip(model.features, model.coefficients) if c is not None]
    terms = [_double_literal(model.intercept)] + [f"{_double_literal(c)} * CAST(`{f}` AS DOUBLE)" for f, c in used]
    guard = " AND ".join(f"`{f}` IS NOT NULL AND NOT isnan(`{f}`)" for f, _ in used) or "TRUE"
    return f"CASE WHEN {guard} THEN {' + '.join(terms)} END"
