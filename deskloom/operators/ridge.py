"""Distributed ridge regression that keeps any number of coefficients in DataFrames."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskloom.sources.workspace import materialize, materialize_with_metrics

_STATE_COLUMNS = (
    "weight",
    "diagonal",
    "residual",
    "effect",
    "direction",
    "direction_image",
)


def fit_crossed_effects(
    cells: DataFrame, penalty: float, tolerance: float = 1e-10, max_iter: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Fit a two-factor ridge model and return the `(a, effect)` and `(b, effect)` DataFrames.

    `cells` has one row per pair of levels `a` and `b`, with the observation count `n` and sum
    `total`. The loss is the sum of `(value - effect of a - effect of b) ** 2` plus `penalty` times
    the sum of all squared effects. The effects of `a` have a closed form given those of `b`, so
    only `b` is solved for. Use the lower-cardinality factor as `b`; its cardinality also bounds
    the number of cells per level of `a`.
    """
    a_window = Window.partitionBy("a")
    a_sums = {
        "a_weight": F.sum("n").over(a_window) + penalty,
        "a_total": F.sum("total").over(a_window),
    }
    cells = materialize(cells.withColumns(a_sums))
    system = cells.groupBy(F.col("b").alias("level")).agg(
        (F.sum("n") + penalty).alias("weight"),
        (F.expr("sum(n - n * (n / a_weight))") + penalty).alias("diagonal"),
        F.expr("sum(total - n * a_total / a_weight) AS residual"),
    )
    entries = cells.selectExpr("a AS row", "b AS level", "n / sqrt(a_weight) AS x")
    b_effects = _solve_conjugate_gradient(
        system, entries, -1, tolerance, max_iter
    ).toDF("b", "effect")
    a_effects = (
        cells.join(b_effects, "b")
        .groupBy("a")
        .agg(F.expr("sum((total - n * effect) / a_weight) AS effect"))
    )
    return a_effects, b_effects


def fit_term_effects(
    examples: DataFrame, penalty: float, tolerance: float, max_iter: int = 1000
) -> DataFrame:
    """Fit a ridge regression on binary term features and return the `effect` of each `term`.

    `examples` has a unique `row` ID, an array of distinct `terms` and the target `value`.
    """
    entries = examples.selectExpr("row", "explode(terms) AS level", "1D AS x", "value")
    system = entries.groupBy("level").agg(
        F.lit(float(penalty)).alias("weight"),
        (F.count("*") + float(penalty)).alias("diagonal"),
        F.sum("value").alias("residual"),
    )
    return _solve_conjugate_gradient(
        system, entries.drop("value"), 1, tolerance, max_iter
    ).toDF("term", "effect")


def _solve_conjugate_gradient(
    system: DataFrame, entries: DataFrame, sign: int, tolerance: float, max_iter: int
) -> DataFrame:
    """Solve `(weight + sign * X'X) effect = residual`, with X given as sparse `entries`.

    Uses the Chronopoulos and Gear (1989) variant of conjugate gradient, preconditioned by
    `diagonal`. This variant computes both inner products together, so each iteration is one Spark
    query. All vectors stay in a DataFrame with one row per `level`; only three scalars reach the
    driver. Iteration stops when no preconditioned residual exceeds `tolerance` in absolute value.
    """
    state = system.withColumns(
        {name: F.lit(0.0) for name in _STATE_COLUMNS if name not in system.columns}
    )
    state, previous = materialize(state), None
    for iteration in count():
        state, metrics = materialize_with_metrics(
            _with_matvec_product(state, entries, sign),
            fit=F.expr("sum(residual * guess)"),
            curvature=F.expr("sum(image * guess)"),
            largest=F.expr("coalesce(max(abs(guess)), 0)"),
        )
        if metrics["largest"] <= tolerance:
            return state.select("level", "effect")
        if iteration == max_iter:
            raise ArithmeticError(f"the effects did not settle within {max_iter} steps")
        beta = metrics["fit"] / previous[0] if previous else 0.0
        correction = beta * metrics["fit"] / previous[1] if previous else 0.0
        step_size = metrics["fit"] / (metrics["curvature"] - correction)
        previous = metrics["fit"], step_size
        state = _update_solver_state(state, beta, step_size)


def _with_matvec_product(state: DataFrame, entries: DataFrame, sign: int) -> DataFrame:
    """Add the preconditioned residual as `guess` and its matrix-vector product as `image`."""
    joined = entries.join(
        state.selectExpr("level", "residual / diagonal AS guess"), "level"
    )
    partial_products = joined.selectExpr(
        "level", "x * sum(x * guess) OVER (PARTITION BY row) AS pull"
    )
    combined = state.unionByName(partial_products, allowMissingColumns=True)
    summed = combined.groupBy("level").agg(
        *[F.expr(f"sum({c}) AS {c}") for c in (*_STATE_COLUMNS, "pull")]
    )
    return summed.selectExpr(
        "level",
        *_STATE_COLUMNS,
        "residual / diagonal AS guess",
        f"weight * (residual / diagonal) + {sign} * pull AS image",
    )


def _update_solver_state(state: DataFrame, beta: float, step_size: float) -> DataFrame:
    direction = F.col("guess") + beta * F.col("direction")
    direction_matvec = F.col("image") + beta * F.col("direction_image")
    return state.select(
        "level",
        "weight",
        "diagonal",
        (F.col("residual") - step_size * direction_matvec).alias("residual"),
        (F.col("effect") + step_size * direction).alias("effect"),
        direction.alias("direction"),
        direction_matvec.alias("direction_image"),
    )
