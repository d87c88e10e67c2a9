"""Test fitted models against brute-force NumPy implementations or on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_list, struct

from shotlake import Lake, Store
from shotlake.models import bootstrap, clusters, huber, neighbours, patterns, skill
from shotlake.operators.court_maps import hex_accuracy
from shotlake.plans import efficiency, learning
from tests.support import (
    assert_same_rows,
    make_df,
    query_views,
    read_table_records,
    collect_rows,
    write_lake,
)


def query_column_arrays(data_dir: str, query: str, num_columns: int) -> np.ndarray:
    return (
        np.array(query_views(data_dir, query), dtype=float).reshape(-1, num_columns).T
    )


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 0.1, abs_residuals**2 / 2, 0.1 * (abs_residuals - 0.05)
    ).sum()


def assert_is_huber_minimum(fit: tuple, x: np.ndarray, y: np.ndarray) -> None:
    """Assert that the fit minimises the Huber loss. The loss is convex, so a zero gradient is sufficient."""
    count, y_at_zero, y_at_one, loss = fit
    assert count == len(x)
    if len(set(x)) < 2:
        assert (y_at_zero, y_at_one, loss) == (None, None, None)
        return
    residuals = y - y_at_zero - (y_at_one - y_at_zero) * x
    assert loss == pytest.approx(huber_loss(residuals))
    assert [
        residuals.clip(-0.1, 0.1).sum(),
        residuals.clip(-0.1, 0.1) @ x,
    ] == pytest.approx([0, 0], abs=1e-7)


def test_robust_fit_minimises_huber_loss(spark, data_dir):
    (fit,) = collect_rows(efficiency.robust_efficiency_fit(spark, data_dir))
    assert_is_huber_minimum(
        fit, *query_column_arrays(data_dir, "SELECT x, y FROM points", 2)
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0.5, 0.0), (0.5, 1.0)],
        [(0.5, 0.0), (0.501, 1.0)],
        [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)],
        [(0.0, 0.0)] * 500 + [(0.0, 1.0)] * 499 + [(1.0, 1.0), (0.5, 0.0)],
        [(0.0, 0.3), (0.2, 0.3), (1.0, 0.3)],
    ],
    ids=["one rate", "steep", "no inliers", "nearly flat loss", "constant"],
)
def test_robust_fit_on_degenerate_points(spark, points):
    (fit,) = collect_rows(
        huber.fit_huber_regression(
            make_df(spark, points, "contest_pct double, shot_pct double")
        )
    )
    assert_is_huber_minimum(fit, *np.array(points).T)


def test_bootstrap_interval_matches_sandwich_estimator(spark, data_dir):
    ((count, slope, ci_lower, ci_upper),) = collect_rows(
        efficiency.efficiency_slope_bootstrap(spark, data_dir)
    )
    x, y = query_column_arrays(data_dir, "SELECT x, y FROM points", 2)
    assert count == len(x)
    if not count:
        assert (slope, ci_lower, ci_upper) == (None, None, None)
        return
    coefficients = np.polyfit(x, y, 1)
    x_centred = x - x.mean()
    std_error = np.linalg.norm(x_centred * (y - np.polyval(coefficients, x))) / (
        x_centred @ x_centred
    )
    assert slope == pytest.approx(coefficients[0])
    assert [ci_lower, ci_upper] == pytest.approx(
        [slope - 1.96 * std_error, slope + 1.96 * std_error], abs=std_error
    )


def test_bootstrap_is_deterministic_across_partitionings(spark, lakes, request):
    expected = collect_rows(
        efficiency.efficiency_slope_bootstrap(spark, lakes["awkward"])
    )
    request.getfixturevalue("many_partitions")
    assert_same_rows(
        efficiency.efficiency_slope_bootstrap(spark, lakes["awkward"]), expected
    )


def test_resamples_draw_from_the_poisson_distribution():
    means = np.array([1, 3, 1, 10**7])
    draws = bootstrap.sample_poisson(means, np.arange(4), 50_000)
    assert draws.mean(axis=1) == pytest.approx(means, rel=0.02) and draws.var(
        axis=1
    ) == pytest.approx(means, rel=0.03)
    assert (draws[0] == 0).mean() == pytest.approx(1 / math.e, abs=0.01)
    assert abs(np.corrcoef(draws[0], draws[2])[0, 1]) < 0.02


def test_shot_location_clusters_match_reference_kmeans(spark, data_dir):
    on_half_court = "loc_x BETWEEN -250 AND 250 AND loc_y BETWEEN -52 AND 417"
    *locations, made = query_column_arrays(
        data_dir,
        f"SELECT loc_x, loc_y, shot_made_flag FROM shots WHERE {on_half_court}",
        3,
    )
    locations = np.transpose(locations)
    centroids = np.array(clusters.INITIAL_CENTROIDS, dtype=float)
    for _ in range(10):
        assignments = ((locations[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = locations[assignments == cluster].mean(axis=0)
    outcomes_by_cluster = [made[assignments == cluster] for cluster in range(8)]
    assert_same_rows(
        learning.shot_location_clusters(spark, data_dir),
        [
            (
                cluster + 1,
                *centroids[cluster],
                len(outcomes),
                int(outcomes.sum()),
                outcomes.mean() if len(outcomes) else None,
            )
            for cluster, outcomes in enumerate(outcomes_by_cluster)
        ],
    )


def test_archetypes_explain_most_of_the_variance(spark, lakes, tmp_path):
    players = learning.shooter_archetypes(spark, lakes["sf0.01"], tmp_path).toPandas()
    shares = players[list(clusters.ZONE_SHARES)]
    groups = shares.groupby(players.archetype)
    assert sorted(groups.groups) == [1, 2, 3, 4, 5]
    assert ((shares - groups.transform("mean")) ** 2).sum().sum() <= 0.35 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()
    assert_same_rows(
        Store(spark, tmp_path).table("archetypes").read(),
        [(archetype, len(group), *group.mean()) for archetype, group in groups],
    )


def test_archetypes_cover_every_player_with_enough_shots(spark, data_dir):
    players = learning.shooter_archetypes(spark, data_dir).where(
        "archetype BETWEEN 1 AND 5"
    )
    expected_sql = """SELECT player_id, count(*), avg((loc_x ** 2 + loc_y ** 2 <= 1600)::INTEGER), 1::DOUBLE
        FROM mapped GROUP BY player_id HAVING count(*) >= 50"""
    total_share_expr = " + ".join(clusters.ZONE_SHARES)
    assert_same_rows(
        players.selectExpr("player_id", "shots", "rim_share", total_share_expr),
        query_views(data_dir, expected_sql),
    )


def ridge_ratings(data_dir: str) -> list[tuple]:
    """Compute reference ridge ratings on individual shots by alternating exact updates of player and cell effects."""
    query = "SELECT player_id, dense_rank() OVER (ORDER BY hex_i, hex_j) - 1, shot_made_flag FROM mapped"
    player_ids, cell, made = query_column_arrays(data_dir, query, 3).astype(int)
    if not len(made):
        return []
    unique_ids, player = np.unique(player_ids, return_inverse=True)
    residuals = made - made.mean()
    player_effects = np.zeros(len(unique_ids))
    for _ in range(500):
        cell_effects = np.bincount(cell, residuals - player_effects[player]) / (
            np.bincount(cell) + 50
        )
        player_effects = np.bincount(player, residuals - cell_effects[cell]) / (
            np.bincount(player) + 50
        )
    return list(
        zip(
            unique_ids,
            np.bincount(player),
            np.bincount(player, made).astype(int),
            made.mean() + player_effects,
        )
    )


def test_adjusted_accuracy_matches_ridge_solution(spark, data_dir):
    assert_same_rows(
        learning.location_adjusted_accuracy(spark, data_dir), ridge_ratings(data_dir)
    )


def test_adjusted_accuracy_with_too_many_cells_to_broadcast(
    spark, lakes, many_partitions
):
    assert_same_rows(
        learning.location_adjusted_accuracy(spark, lakes["awkward"]),
        ridge_ratings(lakes["awkward"]),
    )


def assert_prior_maximises_likelihood(
    counts: list[tuple[int, int]], mean: float, strength: float
) -> None:
    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(mean: float, strength: float) -> float:
        alpha = mean * strength
        beta = (1 - mean) * strength
        return sum(
            log_beta(made + alpha, attempts - made + beta) - log_beta(alpha, beta)
            for attempts, made in counts
        )

    assert 1 <= strength <= 1000
    means = np.clip(
        [mean - 1e-4, mean, mean + 1e-4, *np.linspace(0.05, 0.95, 10)], 1e-9, 1 - 1e-9
    )
    strengths = np.clip(
        [strength * 0.999, strength, strength * 1.001, *np.geomspace(1, 1000, 10)],
        1,
        1000,
    )
    assert (
        log_likelihood(mean, strength)
        >= max(log_likelihood(m, s) for m in means for s in strengths) - 1e-8
    )


def test_skill_estimates_use_maximum_likelihood_prior(spark, data_dir):
    estimates = collect_rows(learning.three_point_skill_estimates(spark, data_dir))
    query = "SELECT player_id, count(*), count(*) FILTER (shot_made_flag = 1) FROM threes GROUP BY player_id"
    counts = query_views(data_dir, query)
    mean, strength = estimates[0][3:5] if estimates else (0.5, 1)
    assert_prior_maximises_likelihood([row[1:] for row in counts], mean, strength)
    expected = [
        (*row, mean, strength, (row[2] + mean * strength) / (row[1] + strength))
        for row in counts
    ]
    assert_same_rows(estimates, expected)


@pytest.mark.parametrize(
    "counts",
    [
        [(5, 0), (9, 0)],
        [(3, 3)],
        [(1, 0), (1, 1)],
        [(50, 0), (50, 50)],
        [(100, 40)] * 9,
        [(10**5, 4 * 10**4), (9, 1)],
    ],
    ids=[
        "no makes",
        "no misses",
        "single shots",
        "all or nothing",
        "all alike",
        "one giant",
    ],
)
def test_prior_on_degenerate_counts(spark, counts):
    assert_prior_maximises_likelihood(
        counts, *skill.fit_prior(make_df(spark, counts, "attempts bigint, made bigint"))
    )


def assert_near_optimal_neighbours(
    actual: list[tuple], cells: list[tuple], min_ratio: float
) -> None:
    """Assert that cosine similarities are exact, correctly ranked and sum to at least `min_ratio` of the optimum."""
    counts = pd.DataFrame(cells, columns=["player", "i", "j", "n"])
    vectors = (
        counts.pivot(index="player", columns=["i", "j"], values="n")
        .fillna(0)
        .astype(float)
    )
    vectors = vectors[vectors.sum(axis=1) >= 50]
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = pd.DataFrame(
        unit_vectors @ unit_vectors.T, vectors.index, vectors.index
    )
    ranked = defaultdict(list)
    for player, rank, neighbour, similarity in sorted(actual):
        ranked[player].append((-similarity, neighbour))
        assert rank == len(ranked[player]) and neighbour != player
        assert similarity == pytest.approx(similarities.at[player, neighbour])
    assert set(ranked) <= set(vectors.index)
    for player in vectors.index:
        assert ranked[player] == sorted(set(ranked[player])) and len(
            ranked[player]
        ) == min(5, len(vectors) - 1)
    optimal_total = sum(
        similarities[player].drop(player).nlargest(5).sum() for player in vectors.index
    )
    assert sum(row[3] for row in actual) >= min_ratio * optimal_total - 1e-9


PLAYER_CELLS_SQL = "SELECT player_id, hex_i, hex_j, count(*) FROM mapped GROUP BY ALL"


def test_similar_shooters_are_exact_for_a_small_league(spark, data_dir):
    assert_near_optimal_neighbours(
        collect_rows(learning.similar_shooters(spark, data_dir)),
        query_views(data_dir, PLAYER_CELLS_SQL),
        1,
    )


def test_similar_shooters_are_near_optimal_in_a_deep_tree(spark, lakes):
    actual = neighbours.find_similar_players(
        Lake(spark, lakes["sf0.1"]).player_cells(), landmarks_per_node=24
    )
    assert_near_optimal_neighbours(
        collect_rows(actual), query_views(lakes["sf0.1"], PLAYER_CELLS_SQL), 0.98
    )


def test_finds_neighbours_for_identical_and_disjoint_shot_maps(spark):
    cells = [(player, 0, 0, 60) for player in range(150)] + [
        (player, player, -1, 60) for player in range(150, 200)
    ]
    cells_df = make_df(
        spark, cells, "player_id bigint, hex_i int, hex_j int, attempts bigint"
    )
    assert_near_optimal_neighbours(
        collect_rows(neighbours.find_similar_players(cells_df, landmarks_per_node=16)),
        cells,
        1,
    )


def test_shot_make_model_beats_constant_baseline(spark, lakes, tmp_path):
    scored = learning.shot_make_model(spark, lakes["sf0.01"], tmp_path).toPandas()
    ((baseline,),) = query_views(
        lakes["sf0.01"], "SELECT avg(shot_made_flag) FROM shots WHERE season < 2023"
    )

    def log_loss(probability) -> float:
        return -np.log(
            np.where(scored.shot_made_flag == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(scored.make_probability) <= 0.97 * log_loss(baseline)
    assert scored.make_probability.mean() == pytest.approx(
        scored.shot_made_flag.mean(), abs=0.04
    )
    report = Store(spark, tmp_path).report("make_model_log_loss").read().first()
    assert report.log_loss == pytest.approx(log_loss(scored.make_probability))
    assert report.baseline_log_loss == pytest.approx(log_loss(baseline), rel=1e-5)


def test_shot_make_model_scores_every_held_out_shot(spark, data_dir):
    scored = learning.shot_make_model(spark, data_dir).where(
        "make_probability > 0 AND make_probability < 1"
    )
    columns = scored.columns[:-1]
    expected = query_views(
        data_dir, f"SELECT {', '.join(columns)} FROM shots WHERE season >= 2023"
    )
    assert_same_rows(scored.select(*columns), expected)


def test_forecast_beats_both_baselines(spark, lakes, tmp_path):
    forecasts = learning.next_season_accuracy_forecast(
        spark, lakes["sf0.1"], tmp_path
    ).toPandas()
    query = "SELECT x_id, season, made_3pt, attempted_3pt FROM summary WHERE entity_type = 'player'"
    seasons = pd.DataFrame(
        query_views(lakes["sf0.1"], query),
        columns=["player_id", "season", "made", "tries"],
    )
    training = seasons.query("season < 2024")
    held_out = forecasts.merge(seasons.query("season == 2024 and tries > 0"))
    predictions = (
        held_out.forecast_pct,
        held_out.last_pct,
        training.made.sum() / training.tries.sum(),
    )
    errors = [
        np.average((held_out.made / held_out.tries - pred) ** 2, weights=held_out.tries)
        for pred in predictions
    ]
    assert errors[0] <= 0.95 * min(errors[1:])
    assert_same_rows(
        Store(spark, tmp_path).report("forecast_error").read(),
        [(len(held_out), *errors)],
    )


def test_forecast_covers_previous_season_shooters(spark, data_dir):
    forecasts = learning.next_season_accuracy_forecast(spark, data_dir).where(
        "forecast_pct BETWEEN 0 AND 1"
    )
    expected_sql = """SELECT x_id, attempted_3pt, made_3pt / attempted_3pt FROM summary
        WHERE entity_type = 'player' AND season = 2023 AND attempted_3pt > 0"""
    assert_same_rows(
        forecasts.drop("forecast_pct"), query_views(data_dir, expected_sql)
    )


def test_imputation_beats_pooled_rate_baseline(spark, lakes, tmp_path):
    observed = (
        learning.impute_contested_counts(spark, lakes["sf0.1"], tmp_path)
        .toPandas()
        .dropna()
    )
    training = observed.query("season != 2024")
    held_out = observed.query("season == 2024")
    pooled_baseline = (
        held_out.attempted_3pt
        * training.observed_3pt.sum()
        / training.attempted_3pt.sum()
    )
    errors = [
        (held_out.observed_3pt - pred).abs().mean()
        for pred in (held_out.predicted_3pt, pooled_baseline)
    ]
    assert errors[0] <= 0.9 * errors[1]
    assert_same_rows(
        Store(spark, tmp_path).report("imputation_error").read(),
        [(len(held_out), *errors)],
    )


def test_imputation_covers_every_player_season(spark, data_dir):
    predictions = learning.impute_contested_counts(spark, data_dir).where(
        "predicted_3pt BETWEEN 0 AND attempted_3pt"
    )
    expected_sql = """SELECT x_id, season, attempted_3pt, max(contested_3pt) FROM summary NATURAL LEFT JOIN contested
        WHERE entity_type = 'player' GROUP BY ALL"""
    assert_same_rows(
        predictions.drop("predicted_3pt"), query_views(data_dir, expected_sql)
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "first_season", "echo"),
    [
        (
            learning.shot_make_model,
            "shot_detail",
            "shot_made_flag",
            2023,
            "shot_made_flag",
        ),
        (
            learning.next_season_accuracy_forecast,
            "shot_detail",
            "shot_made_flag",
            2024,
            "",
        ),
        (
            learning.impute_contested_counts,
            "hustle_player",
            "contested_shots_3pt",
            2024,
            "observed_3pt",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, lakes, tmp_path, job, table, column, first_season, echo
):
    tables = {
        name: read_table_records(lakes["sf0.001"], name)
        for name in ("shot_detail", "hustle_player")
    }
    for row in tables[table]:
        if row["season"] >= first_season and row[column] is not None:
            row[column] = 0
    actual = job(spark, write_lake(tmp_path, **tables))
    assert_same_rows(actual.drop(echo), job(spark, lakes["sf0.001"]).drop(echo))


def test_patterns_mixtures_and_maps_are_probability_distributions(
    spark, data_dir, tmp_path
):
    share_totals, row_counts = Counter(), Counter()
    result = learning.shot_pattern_factors(spark, data_dir, tmp_path)
    for part, player, _, pattern, i, j, share, *grid in collect_rows(result):
        assert part == "mix" or np.allclose(
            grid, [16, (i + j % 2 / 2) * 16 * math.sqrt(3), j * 24]
        )
        assert share > 0
        share_totals[part, pattern if part == "pattern" else player] += share
        row_counts[part, pattern if part == "pattern" else player] += 1
    assert list(share_totals.values()) == pytest.approx([1] * len(share_totals))
    on_court_sql = "SELECT player_id, count(*) FROM mapped WHERE loc_x BETWEEN -250 AND 250 AND loc_y >= -52 GROUP BY 1"
    for player, shots in query_views(data_dir, on_court_sql):
        assert row_counts["mix", player] > 1
        assert row_counts["map", player] == (
            row_counts["pattern", 1] if shots < 50 else 0
        )
    usage_counts = Counter(
        dict(collect_rows(Store(spark, tmp_path).report("pattern_shots").read()))
    )
    assert usage_counts["learned"] == sum(
        shots for _, shots in query_views(data_dir, on_court_sql)
    )
    assert [(usage_counts.total(),)] == query_views(
        data_dir, "SELECT count(*) FROM shots"
    )


def test_patterns_are_trained_to_convergence(spark, lakes, monkeypatch):
    shots = (
        Lake(spark, lakes["sf0.001"])
        .shots()
        .where("abs(loc_x) <= 250 AND loc_y >= -52")
    )
    cells = hex_accuracy(shots, ["player_id"], patterns.PATTERN_RADIUS)
    shot_maps = cells.groupBy("player_id").agg(
        collect_list(struct("hex_i", "hex_j", "attempts")).alias("map")
    )
    model, _ = patterns.learn_patterns(shots)
    assert (
        np.abs(model.refined(shot_maps).refined(shot_maps).shares - model.shares)
        .sum(axis=1)
        .max()
        / 2
        < 0.001
    )
    monkeypatch.setattr(patterns, "_MAX_PASSES", 6)
    with pytest.raises(ArithmeticError, match="did not converge"):
        patterns.learn_patterns(shots)


def test_smoothed_maps_predict_held_out_shots_for_low_volume_shooters(spark, lakes):
    shots = (
        Lake(spark, lakes["sf0.01"]).shots().where("abs(loc_x) <= 250 AND loc_y >= -52")
    )
    is_training = col("game_event_id") % 3 == 0
    radius = patterns.PATTERN_RADIUS
    model, mixtures = patterns.learn_patterns(shots.where(is_training))
    league_baseline = (
        hex_accuracy(shots.where(is_training), radius=radius)
        .toPandas()
        .eval("league = attempts / attempts.sum()")
    )
    held_out = (
        hex_accuracy(shots.where(~is_training), ["player_id"], radius)
        .join(
            model.smooth_maps(mixtures.where("shots < 50")),
            ["player_id", "hex_i", "hex_j"],
        )
        .toPandas()
        .merge(league_baseline[["hex_i", "hex_j", "league"]])
    )
    assert (
        np.average(np.log(held_out.share / held_out.league), weights=held_out.attempts)
        > 0.05
    )
