"""Models for clustering driving styles and predicting per-trip harsh events and speed.

Results are deterministic: sums use decimal arithmetic, which is order-independent, and all
randomized algorithms are seeded and receive their rows in a fixed order.
"""

from __future__ import annotations

import math
from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.operators.kinematics import STARTS_EVENT
from kerbline.runtime import run_concurrently, materialize

STYLE_FEATURES = ["mean_speed", "mean_abs_acceleration", "events_per_1000"]
KMEANS_SEEDS = (1, 2, 3, 4)
KMEANS_MAX_ITERATIONS = 300
OPERATORS_PER_TASK = 100_000

# Priors for a fleet with no historical data.
PRIOR_EVENTS, PRIOR_READINGS = 0.5, 100
PRIOR_SPEED = 15.0


def _exact_sum(expr: str) -> str:
    return f"double(sum(cast({expr} AS decimal(38, 12))))"


def _exact_mean(expr: str) -> str:
    return f"try_divide({_exact_sum(expr)}, count(*))"


def cluster_driving_styles(
    cleaned: DataFrame, trips: DataFrame, num_clusters: int = 3, min_readings: int = 100
) -> DataFrame:
    """Cluster operators with k-means on standardized ``STYLE_FEATURES``. Group 1 has the lowest mean event rate."""
    operators = summarize(
        cleaned.join(trips.select("trip_id", "operator_id"), "trip_id"),
        ["operator_id"],
        readings="count(*)",
        mean_speed=_exact_mean("speed"),
        mean_abs_acceleration=_exact_mean("abs(acceleration)"),
        events_per_1000=f"1000 * count_if({STARTS_EVENT}) / count(*)",
    )
    operators = materialize(
        operators.where(f"readings >= {min_readings}").drop("readings")
    )
    clustered = _with_clusters(operators, num_clusters)
    rates = summarize(clustered, ["cluster"], rate=_exact_mean("events_per_1000"))
    clusters_by_rate = rates.selectExpr(
        "sort_array(collect_list(struct(rate, cluster))).cluster"
    ).first()[0]
    style_group = F.array_position(
        F.lit(clusters_by_rate).cast("array<int>"), F.col("cluster")
    ).cast("int")
    return clustered.select(*operators.columns, style_group.alias("style_group"))


def _with_clusters(operators: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence with several seeds and add each operator's ``cluster`` from the lowest-cost model."""
    # Cast standard deviations to single precision to discard the trailing digits, which depend on summation order.
    stats = operators.selectExpr(
        "count(*) AS operators",
        f"count(DISTINCT {', '.join(STYLE_FEATURES)}) AS points",
        *(f"float(stddev_pop({name})) AS {name}" for name in STYLE_FEATURES),
    ).first()
    if stats.points < 2:
        return with_columns(operators, cluster="0")

    # Mean-centering does not affect distances, so the features only need scaling.
    features = array_to_vector(
        F.array(*(F.col(name) / (stats[name] or 1.0) for name in STYLE_FEATURES))
    )
    points = operators.repartition(
        math.ceil(stats.operators / OPERATORS_PER_TASK), "operator_id"
    )
    points = materialize(
        points.sortWithinPartitions("operator_id").withColumn("features", features)
    )
    params = {
        "k": min(num_clusters, stats.points),
        "maxIter": KMEANS_MAX_ITERATIONS,
        "tol": 0.0,
        "predictionCol": "cluster",
    }
    fit_tasks = (
        partial(KMeans(seed=seed, **params).fit, points) for seed in KMEANS_SEEDS
    )
    models = run_concurrently(points.sparkSession, *fit_tasks)
    return min(
        models, key=lambda model: round(model.summary.trainingCost / stats.operators, 9)
    ).transform(points)


def predict_harsh_events(
    cleaned: DataFrame, trips: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Predict the harsh event count of each trip starting at or after ``training_cutoff``, given its reading count.

    Uses a Gamma-Poisson credibility model: the fleet's event rate on the training trips, multiplied by an
    operator effect and a bus effect. Effects with little supporting data are shrunk towards 1, and the
    between-operator and between-bus variances are estimated from the data.
    """
    counts = summarize(
        cleaned, ["trip_id"], readings="count(*)", events=f"count_if({STARTS_EVENT})"
    )
    dataset = _with_training_flag(counts.join(trips, "trip_id"), training_cutoff)
    total_events, total_readings = (
        dataset.where("is_training").selectExpr("sum(events)", "sum(readings)").first()
    )
    base_rate = ((total_events or 0) + PRIOR_EVENTS) / (
        (total_readings or 0) + PRIOR_READINGS
    )
    dataset = with_columns(dataset, expected=f"readings * {base_rate}D")
    for factor in ("operator_id", "bus_id"):
        training = dataset.where("is_training")
        level_stats = materialize(
            summarize(
                training, [factor], seen="sum(events)", due=_exact_sum("expected")
            )
        )
        overdispersion = f"try_divide({_exact_sum('pow(seen - due, 2) - seen')}, {_exact_sum('due * due')})"
        variance = level_stats.selectExpr(f"greatest({overdispersion}, 0D)").first()[0]
        effects = level_stats.selectExpr(
            factor, f"(1 + {variance}D * seen) / (1 + {variance}D * due) AS effect"
        )
        dataset = with_columns(
            dataset.join(effects, factor, "left"),
            expected="expected * coalesce(effect, 1)",
        ).drop("effect")
    holdout = dataset.where("NOT is_training")
    return holdout.selectExpr(
        "trip_id", "operator_id", "readings", "events", "expected AS expected_events"
    )


def predict_trip_speed(
    readings: DataFrame, trips: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Predict the mean moving speed of each trip starting at or after ``training_cutoff``.

    The prediction is the training mean plus random effects for route family (non-digit prefix), route and mid-trip hour.
    Effects with little supporting data are shrunk towards 0, so an unseen route falls back to its family's estimate.
    """
    speeds = summarize(
        readings.where("speed > 0"), ["trip_id"], mean_speed=_exact_mean("speed")
    )
    trip_features = with_columns(
        speeds.join(trips, "trip_id"),
        family=r"regexp_extract(coalesce(route, ''), r'\A\D*', 0)",
        line="coalesce(route, '')",
        hour="hour(pull_out + (pull_in - pull_out) / 2)",
    )
    dataset = _with_training_flag(trip_features, training_cutoff)
    base_speed = (
        dataset.where("is_training").selectExpr(_exact_mean("mean_speed")).first()[0]
    )
    dataset = with_columns(dataset, expected=f"{base_speed or PRIOR_SPEED}D")
    for factor in ("family", "line", "hour"):
        effects = _estimate_random_effects(
            with_columns(dataset.where("is_training"), miss="mean_speed - expected"),
            factor,
        )
        dataset = with_columns(
            dataset.join(effects, factor, "left"),
            expected="expected + coalesce(effect, 0)",
        ).drop("effect")
    holdout = dataset.where("NOT is_training")
    return holdout.selectExpr(
        "trip_id", "route", "mean_speed", "greatest(expected, 0D) AS expected_speed"
    )


def _with_training_flag(trips: DataFrame, training_cutoff: datetime) -> DataFrame:
    return materialize(
        with_columns(trips, is_training=f"pull_out < TIMESTAMP_NTZ '{training_cutoff}'")
    )


def _estimate_random_effects(residuals: DataFrame, factor: str) -> DataFrame:
    """Estimate the random ``effect`` of each level of ``factor`` on the residual column ``miss``.

    The within-group and between-group variances are estimated by the method of moments.
    """
    level_stats = materialize(
        summarize(
            residuals,
            [factor],
            n="count(*)",
            total=_exact_sum("miss"),
            squares=_exact_sum("miss * miss"),
        )
    )
    explained_ss = _exact_sum("total * total / n")
    within_var = (
        f"try_divide({_exact_sum('squares')} - {explained_ss}, sum(n) - count(*))"
    )
    between_var = f"try_divide({explained_ss} - count(*) * {within_var}, sum(n))"
    within_var, between_var = level_stats.selectExpr(
        f"greatest({within_var}, 0D)", f"greatest({between_var}, 0D)"
    ).first()
    return level_stats.selectExpr(
        factor,
        f"try_divide({between_var}D * total, {between_var}D * n + {within_var}D) AS effect",
    )
