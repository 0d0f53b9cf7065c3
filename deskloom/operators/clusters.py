"""K-means over sparse vectors of any dimensionality, using joins and aggregations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.sources.workspace import materialize_with_metrics

# Number of points sampled per cluster as candidates for the initial centroids.
_NUM_INIT_CANDIDATES = 20


def sparse_k_means(
    entries: DataFrame, num_clusters: int, seed: int = 0, tolerance: float = 0.01
) -> DataFrame:
    """Return each `point` with its `count` and zero-based `cluster`.

    `entries` has one row per `point` and `dimension`, with the coordinate in `value` and the
    point's weight in `count`. Centroids are stored as a table with one row per dimension. Iteration
    stops once the relative decrease in the sum of squared distances is at most `tolerance`.
    """
    initial_points = _init_centroids(entries, num_clusters, seed)
    cluster = F.array_position(F.lit(initial_points), F.col("point")) - 1
    members = entries.withColumn("cluster", cluster).where("cluster >= 0")
    members, sizes = members.withColumn("count", F.lit(1)), dict.fromkeys(
        range(len(initial_points)), 1
    )
    prev_cost = np.inf
    while True:
        assignments, metrics = materialize_with_metrics(
            _assign_nearest_centroid(entries, members, sizes),
            spread=F.expr("sum(count * distance)"),
            sizes=F.expr(
                _array_sql(
                    f"sum(if(cluster = {c}, count, 0))" for c in range(len(sizes))
                )
            ),
        )
        if not 1e-9 < metrics["spread"] < (1 - tolerance) * prev_cost:
            return assignments.drop("distance")
        prev_cost, sizes = metrics["spread"], {
            c: size for c, size in enumerate(metrics["sizes"]) if size
        }
        members = entries.join(assignments.select("point", "cluster"), "point")


def _assign_nearest_centroid(
    entries: DataFrame, members: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Assign each point to the nearest centroid of `members`, with its squared `distance`."""
    means = _array_sql(
        f"sum(if(cluster = {c}, count * value, 0)) / {n}" for c, n in sizes.items()
    )
    cluster_indices = range(len(sizes))
    centroids, metrics = materialize_with_metrics(
        members.groupBy("dimension").agg(F.expr(f"{means} AS means")),
        squares=F.expr(
            _array_sql(f"sum(means[{c}] * means[{c}])" for c in cluster_indices)
        ),
    )
    dot_products = _array_sql(
        f"sum(value * coalesce(means[{c}], 0))" for c in cluster_indices
    )
    points = (
        entries.join(centroids, "dimension", "left")
        .groupBy("point", "count")
        .agg(
            F.expr(f"{dot_products} AS products"),
            F.expr("sum(value * value) AS square"),
        )
    )
    partial_distances = F.zip_with(
        F.lit(metrics["squares"]), "products", lambda sq_norm, dot: sq_norm - 2 * dot
    )
    return points.withColumn("gaps", partial_distances).selectExpr(
        "point",
        "count",
        "int(array_position(gaps, array_min(gaps))) - 1 AS cluster",
        "square + array_min(gaps) AS distance",
    )


def _init_centroids(entries: DataFrame, num_clusters: int, seed: int) -> list[int]:
    """Greedily pick initial centroids from a bounded sample, minimizing the cost at each step."""
    points = entries.select("point", "count").distinct()
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "point"), 2**40) + 1) / 2**40
    priorities = points.select("point", (F.col("count") / uniform).alias("priority"))
    candidates = priorities.orderBy(F.desc("priority"), "point").limit(
        num_clusters * _NUM_INIT_CANDIDATES
    )
    sample = entries.join(F.broadcast(candidates), "point").toArrow().to_pandas()

    by_point = sample.assign(square=sample["value"] ** 2).groupby("point")
    sq_norms = by_point["square"].sum()
    # Priority sampling upweights low-weight points to account for those that were not sampled.
    weights = np.maximum(by_point["count"].first(), sample["priority"].min()).to_numpy()
    shared_entries = sample[sample.duplicated("dimension", keep=False)]
    vectors = shared_entries.pivot_table("value", "point", "dimension").reindex(
        sq_norms.index
    )
    vectors = vectors.fillna(0).to_numpy(float)
    distances = (
        np.add.outer(sq_norms.to_numpy(), sq_norms.to_numpy()) - 2 * vectors @ vectors.T
    )
    np.fill_diagonal(distances, 0)

    selected = []
    min_distances = np.full(len(sq_norms), np.inf)
    for _ in range(min(num_clusters, len(sq_norms))):
        costs = (np.minimum(distances, min_distances) @ weights).round(6)
        costs[selected] = np.inf
        selected.append(costs.argmin())
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return sq_norms.index[selected].tolist()


def _array_sql(exprs) -> str:
    return f"array({', '.join(exprs)})"
