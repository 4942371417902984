"""Regressions with dependent predictors, neighbours and silhouettes over many features, against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstat.operators import cluster, linear
from shopstat.operators.neighbors import nearest_in_full
from shopstat.plans import players


@pytest.fixture(scope="module")
def dependent_players(spark, medium, tmp_path_factory):
    """The player records with a repeated, a constant and a summed predictor."""
    folder = str(tmp_path_factory.mktemp("players"))
    table = spark.read.parquet(f"{medium}/player_stats.parquet")
    table = table.withColumn("runs", F.col("hits")).withColumn("years", F.lit(7).cast("long")).withColumn("c_walks", F.col("rbi") + F.col("walks"))
    table.coalesce(1).write.parquet(f"{folder}/player_stats.parquet")
    return folder


def test_dependent_predictors_get_coefficient_zero(spark, dependent_players):
    rows = {r.term: r for r in players.ols_coefficients(spark, dependent_players).collect()}
    zero = {t for t, r in rows.items() if r.std_err is None}
    assert zero == {"runs", "years", "c_walks"} and all(rows[t].coef == 0 for t in zero)
    data = players.design(spark.read.parquet(f"{dependent_players}/player_stats.parquet")).toPandas()
    used = [p for p in players.PREDICTORS if p not in zero]
    x = np.column_stack([np.ones(len(data)), data[used].to_numpy()])
    beta = np.linalg.lstsq(x, data.salary.to_numpy(), rcond=None)[0]
    assert [rows[t].coef for t in ["intercept", *used]] == pytest.approx(beta.tolist(), rel=1e-6, abs=1e-6)
    intervals = {r.term: r for r in players.coefficient_intervals(spark, dependent_players).collect()}
    assert {t for t, r in intervals.items() if r.ci_lower is None} == zero
    for t in used:
        assert (intervals[t].ci_lower > 0 or intervals[t].ci_upper < 0) == (rows[t].p_value < 0.05)


def test_holdout_path_never_gets_worse_on_training_rows(spark, dependent_players):
    rows = sorted(players.stepwise_holdout_path(spark, dependent_players).collect())
    errors = [r.train_mse for r in rows]
    assert len(rows) == 20 and all(b <= a * (1 + 1e-12) for a, b in zip(errors, errors[1:]))


@pytest.mark.parametrize("job", [
    "ols_fit_summary", "regression_diagnostics", "residual_quantiles", "variance_inflation", "mallows_cp", "forward_stepwise_selection",
    "stepwise_cv_path", "best_subset_selection", "ridge_path", "lasso_path", "elastic_net_cv", "grid_search_tuning", "nested_validation",
    "cross_validation_scores", "cross_val_predictions", "regression_metrics", "principal_components_regression", "partial_least_squares",
])
def test_player_regressions_run_with_dependent_predictors(spark, dependent_players, job):
    assert getattr(players, job)(spark, dependent_players).count() > 0


def test_best_subsets_leave_dependent_predictors_out_of_account(spark, dependent_players):
    data = players.design(spark.read.parquet(f"{dependent_players}/player_stats.parquet"))
    m = linear.total(linear.moments(data, {c: F.col(c) for c in [*players.PREDICTORS, "salary"]}))
    for r in players.best_subset_selection(spark, dependent_players, 3).collect():
        assert r.rss == pytest.approx(linear.rss_of(m, r.terms, "salary"), rel=1e-8)
        assert r.rss <= linear.rss_of(m, linear.forward_path(m, players.PREDICTORS, "salary", r["size"]), "salary") * (1 + 1e-9)


def test_neighbours_over_many_features_equal_a_full_scan(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 3, (700, 24)).astype(float)  # few values, so that distances tie
    x[350:] = x[:350]
    names = [f"f{i}" for i in range(24)]
    table = spark.createDataFrame([(i, f"p{i % 7}", *map(float, r)) for i, r in enumerate(x)], "id LONG, label STRING, " + ", ".join(f"{n} DOUBLE" for n in names))
    queries = table.where("id % 10 = 0")
    found = nearest_in_full(table.repartition(5), queries, names, 6, "id", "id", "label").collect()
    assert len(found) == 70 * 6
    for i in range(0, 700, 10):
        far = ((x - x[i]) ** 2).sum(axis=1)
        want = np.lexsort((np.arange(700), far))[:6]
        got = sorted((r.rank, r.nn_label, r.dist2) for r in found if r.id == i)
        assert got == [(n + 1, f"p{j % 7}", far[j]) for n, j in enumerate(want)]
    assert nearest_in_full(table, queries.limit(0), names, 3, "id", "id", "label").collect() == []


def test_silhouette_over_many_features(spark):
    rng = np.random.default_rng(12)
    own = rng.integers(0, 3, 900)
    x = rng.standard_normal((900, 5)) + 1.5 * own[:, None]
    own[0] = 7  # alone in its cluster
    far = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    s = []
    for i in range(900):
        means = {c: far[i, own == c].sum() / max(1, (own == c).sum() - (c == own[i])) for c in set(own.tolist())}
        a, b = means.pop(own[i]), min(means.values())
        s.append((b - a) / max(a, b) if (own == own[i]).sum() > 1 else 0)
    table = spark.createDataFrame([(i, int(c), *map(float, r)) for i, (c, r) in enumerate(zip(own, x))], "id LONG, c INT, a DOUBLE, b DOUBLE, d DOUBLE, e DOUBLE, f DOUBLE")
    assert cluster.sampled_silhouette(table, list("abdef"), "c", "id") == pytest.approx(np.mean(s), abs=1e-9)
    assert cluster.sampled_silhouette(table, list("abdef"), "c", "id", rows=400) == pytest.approx(np.mean(s), abs=0.05)
    assert cluster.sampled_silhouette(table.where("c = 1"), list("abdef"), "c", "id") == 0
