"""Tests that validate the models against closed-form solutions, brute-force search and held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from adtally import schemas
from adtally.functions import gamma
from adtally.models import daypart, priors, rates, suspects, uncertainty
from adtally.plans import modelling
from tests.rows import (
    AD,
    DAY,
    at,
    click_row,
    day,
    fact_row,
    make_facts_df,
    make_df,
    make_log_df,
    print_row,
    collect_tuples,
)
from tests.sql import assert_same_rows, create_duckdb_connection

KEY = list(schemas.CREATIVE_KEY)
VALID_FACTS_SQL = """
    FROM hourly_counts SEMI JOIN known_sites USING (site)
    WHERE COLUMNS('_id$') IS NOT NULL AND n_prints > 0 AND n_clicks BETWEEN 0 AND n_prints
"""

log_gamma = np.vectorize(math.lgamma)


def make_posteriors_df(spark, line_items):
    rows = [
        {
            "site": "MLA",
            "campaign_id": 1,
            "line_item_id": line_item_id,
            "creative_id": creative_id,
            "alpha": alpha,
            "beta": beta,
        }
        for line_item_id, parameters in enumerate(line_items)
        for creative_id, (alpha, beta) in enumerate(parameters)
    ]
    return make_df(
        spark, f"{schemas.CREATIVE_KEY_DDL}, alpha DOUBLE, beta DOUBLE", rows
    )


def log_loss(rate, successes, trials):
    return -(successes * np.log(rate) + (trials - successes) * np.log1p(-rate)).sum()


def beta_cdf(x, alpha, beta):
    """Return the Beta CDF for integer parameters, computed as P(Binomial(alpha + beta - 1, x) >= alpha)."""
    if x >= 1:
        return 1.0
    if alpha > beta:
        return 1 - beta_cdf(1 - x, beta, alpha)
    n, k = alpha + beta - 1, np.arange(1, alpha)
    log_terms = n * math.log1p(-x) + np.cumsum(
        np.r_[0, np.log((n - k + 1) / k * x / (1 - x))]
    )
    return 1 - np.exp(log_terms).sum()


def test_credible_intervals_are_accurate_across_parameter_scales(spark):
    sizes = [1, 2, 3, 10, 500, 10**6]
    pairs = [(a, b) for a in sizes for b in sizes] + [
        (1, 10**12),
        (10**12, 1),
        (7, 10**10),
        (10**5, 10**9),
    ]
    intervals = uncertainty.compute_credible_intervals(
        make_posteriors_df(spark, [[*pairs, (0.5, 3), (3, -1), (None, 2)]])
    ).collect()
    assert len(intervals) == len(pairs)
    for row in intervals:
        assert 0 < row.low_rate < row.mean_rate < row.high_rate < 1
        for level, rate in ((0.025, row.low_rate), (0.975, row.high_rate)):
            cdf_below, cdf_above = (
                beta_cdf(rate * factor, int(row.alpha), int(row.beta))
                for factor in (0.9995, 1.0005)
            )
            assert cdf_below < level < cdf_above, row


def test_win_probabilities_match_monte_carlo_estimates(spark):
    rng = np.random.default_rng(0)
    line_items = [
        [(5, 95)],
        [(1, 1), (1, 1), (1, 1)],
        [(1, 3), (1, 19), (1, 23), (1, 27)],
        [(1, 1), (3e10, 7e10)],
        [(1, 30), (5e9, 95e9), (5e9 + 1e5, 95e9), (1, 1e9)],
        [(1, 1000), (1, 3000), (2, 1e6), (1e9, 1), (1e9, 2)],
        [(1.5, 20.5), (50, 950), (5_000, 95_000), (500_000, 9_500_000), (5e7, 95e7)],
        [
            (1 + n / 20 - 0.3 * n**0.5, 1 + 0.95 * n)
            for n in np.geomspace(100, 1e13, 12).repeat(2) * ([1, 1.5] * 12)
        ],
        [
            (1 + rng.binomial(n, 0.05), 1 + 0.95 * n)
            for n in np.geomspace(100, 1e6, 150).astype(int)
        ],
    ]
    probabilities_pdf = uncertainty.best_creative_probability(
        make_posteriors_df(spark, line_items)
    ).toPandas()
    assert probabilities_pdf.query("n_creatives == 1").p_best.tolist() == [1]
    for line_item_id, parameters in enumerate(line_items):
        draws = rng.beta(*np.array(parameters).T, size=(200_000, len(parameters)))
        sampled_p_best = np.bincount(
            draws.argmax(axis=1), minlength=len(parameters)
        ) / len(draws)
        p_best = (
            probabilities_pdf[probabilities_pdf.line_item_id == line_item_id]
            .sort_values("creative_id")
            .p_best.to_numpy()
        )
        assert p_best == pytest.approx(sampled_p_best, abs=0.005)
        assert p_best.sum() == pytest.approx(1)


@pytest.mark.parametrize("x", [0.01, 1.0, 7.5, 2e5])
def test_log_rising_factorial_and_derivatives_match_direct_sums(x):
    counts = np.array([0, 1, 5, 100_000])
    for n, *actual in zip(counts, *gamma.log_rising_factorial(np.array(x), counts)):
        factors = x + np.arange(n)
        assert actual[0] == pytest.approx(np.log(factors).sum(), rel=1e-10, abs=1e-10)
        assert actual[1:] == pytest.approx(
            [(1 / factors).sum(), -(1 / factors**2).sum()], rel=1e-6
        )


def beta_binomial_likelihood(a, b, clicks, impressions):
    log_rising = [
        log_gamma(x + n) - math.lgamma(x)
        for x, n in ((a, clicks), (b, impressions - clicks), (a + b, impressions))
    ]
    return (log_rising[0] + log_rising[1] - log_rising[2]).sum()


def grid_search_maximum(
    objective, low=math.log(0.01), high=math.log(1e5), refinements=8
):
    """Return the objective's maximum on a log-spaced grid, recursively refined around the best point."""
    grid = np.linspace(low, high, 9)
    values = [objective(math.exp(point)) for point in grid]
    best_index = int(np.argmax(values))
    if refinements == 0:
        return values[best_index]
    return grid_search_maximum(
        objective,
        grid[max(best_index - 1, 0)],
        grid[min(best_index + 1, 8)],
        refinements - 1,
    )


def test_priors_maximize_likelihood_including_at_parameter_bounds(spark):
    rng = np.random.default_rng(1)
    sizes = np.geomspace(500, 1e6, 20).astype(int)
    counts_by_site = {
        "MLA": (rng.binomial(sizes, rng.beta(3, 60, 20)), sizes),
        "MLB": (rng.binomial(sizes, 0.04), sizes),
        "MLC": (np.array([0, 0, 0]), np.array([500, 900, 70_000])),
        "MCO": (np.array([0, 800]), np.array([500, 800])),
        "MLM": (np.array([600, 800]), np.array([600, 800])),
        "MLU": (np.array([0, 0, 1, 9 * 10**8]), np.array([500, 600, 700, 10**9])),
        "MEC": (np.array([5]), np.array([500])),
    }
    rows = [
        fact_row(n_prints=int(n), n_clicks=int(k), site=site, creative_id=creative_id)
        for site, counts in counts_by_site.items()
        for creative_id, (k, n) in enumerate(zip(*counts))
    ]
    ineligible_rows = [
        fact_row(n_prints=499),
        fact_row(n_prints=500, n_clicks=501, creative_id=77),
    ]
    ineligible_rows.append(fact_row(n_prints=500, campaign_id=None))
    fitted_priors = priors.fit_site_priors(
        make_facts_df(spark, rows + ineligible_rows)
    ).collect()
    expected_creative_counts = {
        site: len(clicks)
        for site, (clicks, _) in counts_by_site.items()
        if len(clicks) > 1
    }
    assert {
        row.site: row.n_creatives for row in fitted_priors
    } == expected_creative_counts
    for site, n_creatives, alpha, beta, log_likelihood in fitted_priors:
        counts = counts_by_site[site]
        grid_maximum = grid_search_maximum(
            lambda b: grid_search_maximum(
                lambda a: beta_binomial_likelihood(a, b, *counts)
            )
        )
        assert 0.01 <= min(alpha, beta) <= max(alpha, beta) <= 1e5
        assert log_likelihood == pytest.approx(
            beta_binomial_likelihood(alpha, beta, *counts), rel=1e-7, abs=1e-8
        )
        assert log_likelihood >= grid_maximum - 1e-4 * n_creatives, site


def assert_marginals_match(fitted_pdf):
    fitted_pdf = fitted_pdf.assign(
        expected=fitted_pdf.n_prints * fitted_pdf.base_ctr * fitted_pdf.hour_factor
    )
    assert np.isfinite(fitted_pdf.expected).all()
    assert (fitted_pdf[["base_ctr", "hour_factor"]] >= 0).all(axis=None)
    for keys, column in ((KEY, "base_ctr"), (["site", "hour"], "hour_factor")):
        groups = fitted_pdf.groupby(keys)
        assert (groups[column].nunique() == 1).all()
        assert groups.expected.sum().to_numpy() == pytest.approx(
            groups.n_clicks.sum().to_numpy(), rel=1e-3, abs=0.05
        )
    for _, site_pdf in fitted_pdf.groupby("site"):
        assert np.average(
            site_pdf.hour_factor, weights=site_pdf.n_prints
        ) == pytest.approx(1)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_hour_factors_reproduce_creative_and_hour_marginals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fitted_df = modelling.hour_adjusted_ctr(spark, data_dir)
    expected_counts = create_duckdb_connection(data_dir, "known_sites").sql(f"""
        SELECT {", ".join(KEY)}, hour, sum(COLUMNS(['n_prints', 'n_clicks']))::BIGINT
        {VALID_FACTS_SQL} AND regexp_full_match(hour, '[01][0-9]|2[0-3]') GROUP BY ALL
    """)
    assert_same_rows(
        fitted_df.drop("base_ctr", "hour_factor").toArrow(),
        expected_counts.to_arrow_table(),
    )
    assert_marginals_match(fitted_df.toPandas())


def test_hour_factors_converge_on_sparsely_connected_and_degenerate_sites(spark):
    cells_by_site = {
        "MLA": [
            (hour, hour + shift, 10**6, 1000 * (1 + shift))
            for hour in range(23)
            for shift in (0, 1)
        ],
        "MLB": [(1, 0, 10**6, 50_000), (1, 1, 10**6, 0), (2, 1, 10, 5)],
        "MLC": [(1, 0, 100, 0), (2, 5, 100, 0)],
        "MCO": [(1, 0, 100, 7), (2, 5, 100, 0), (3, 9, 50, 50), (3, 10, 10**9, 1)],
    }
    rows = [
        fact_row(
            DAY, f"{hour:02d}", impressions, clicks, site=site, creative_id=creative_id
        )
        for site, cells in cells_by_site.items()
        for creative_id, hour, impressions, clicks in cells
    ]
    fitted_pdf = daypart.compute_hour_adjusted_ctr(
        make_facts_df(spark, rows)
    ).toPandas()
    assert len(fitted_pdf) == len(rows)
    assert_marginals_match(fitted_pdf)


def test_unseen_node_falls_back_to_parent_rate(spark):
    history_df = make_facts_df(
        spark,
        [
            fact_row(DAY, "10", 10**6, 10**5),
            fact_row(DAY, "10", 10**6, 10**4, campaign_id=2),
        ],
    )
    tree = rates.RateTree.fit(history_df, rates.AD_LEVELS, "n_clicks", "n_prints")
    overrides_by_hour = {
        "00": {"creative_id": 5},
        "01": {"campaign_id": None},
        "02": {"site": "new"},
    }
    unseen_df = make_facts_df(
        spark,
        [
            fact_row(hour=hour, **overrides)
            for hour, overrides in overrides_by_hour.items()
        ],
    )
    predicted_rates = [
        rate
        for _, rate in collect_tuples(tree.with_rate(unseen_df, "rate"), "hour", "rate")
    ]
    assert predicted_rates == pytest.approx([0.1, 0.055, 0.055], rel=1e-3)


def test_click_model_beats_mean_baseline_on_holdout(spark, large_sample_dir):
    scored_pdf = modelling.click_probability_model(spark, large_sample_dir).toPandas()
    connection = create_duckdb_connection(large_sample_dir, "attribute_clicks")
    [(baseline_ctr,)] = connection.sql(
        "SELECT avg(target) FROM attribute_clicks WHERE ds < '2024-03-07'"
    ).fetchall()
    assert log_loss(scored_pdf.p_click, scored_pdf.target, 1) < 0.95 * log_loss(
        baseline_ctr, scored_pdf.target, 1
    )


def test_click_model_scores_each_holdout_example_once(spark, messy_dir):
    scored_df = modelling.click_probability_model(spark, messy_dir)
    holdout = create_duckdb_connection(messy_dir, "attribute_clicks").sql(
        "FROM attribute_clicks WHERE ds >= '2024-03-07'"
    )
    assert_same_rows(
        scored_df.where("p_click > 0 AND p_click < 1").drop("p_click").toArrow(),
        holdout.to_arrow_table(),
    )


def test_saved_click_model_scores_unlabelled_impressions(spark, tmp_path):
    placements = ["top", "foot"]
    rows = [
        print_row(f"{placement}{i}", at(10), {"placement": placement})
        for placement in placements
        for i in range(40)
    ]
    log_df = make_log_df(
        spark, rows + [click_row(f"top{i}", at(11)) for i in range(20)]
    )
    model = rates.ClickModel.fit(rates.build_click_examples(log_df))
    model.save(str(tmp_path))
    impressions_df = rates.select_impressions(
        make_log_df(
            spark,
            [
                print_row("x", at(10), {"placement": placement})
                for placement in [*placements, None]
            ],
        )
    )
    scores = dict(
        collect_tuples(
            rates.ClickModel.load(spark, str(tmp_path)).score(impressions_df),
            "placement",
            "p_click",
        )
    )
    assert scores == dict(
        collect_tuples(model.score(impressions_df), "placement", "p_click")
    )
    assert 0 < scores["foot"] < scores[None] < scores["top"] < 1


def held_out(data_dir, split_date, condition="true"):
    """Sum valid counts per creative for the training period (before split_date) and the holdout period."""
    valid_pdf = (
        create_duckdb_connection(data_dir, "known_sites")
        .sql(f"{VALID_FACTS_SQL} AND {condition}")
        .df()
    )
    is_train = valid_pdf.ds < pd.Timestamp(split_date)
    return (
        split_pdf.groupby(KEY)[list(schemas.COUNTS)].sum()
        for split_pdf in (valid_pdf[is_train], valid_pdf[~is_train])
    )


def test_new_creative_ctr_model_beats_mean_baseline(spark, large_sample_dir):
    train_pdf, holdout_pdf = held_out(large_sample_dir, date(2024, 2, 20))
    predictions_pdf = modelling.new_creative_ctr_model(
        spark, large_sample_dir
    ).toPandas()
    assert (
        predictions_pdf.set_index(KEY).n_clicks.to_dict()
        == holdout_pdf.drop(train_pdf.index, errors="ignore").n_clicks.to_dict()
    )
    known_campaigns_pdf = predictions_pdf.merge(
        train_pdf.reset_index()[["site", "campaign_id"]].drop_duplicates()
    )
    baseline_ctr = train_pdf.n_clicks.sum() / train_pdf.n_prints.sum()
    outcomes = known_campaigns_pdf.n_clicks, known_campaigns_pdf.n_prints
    assert log_loss(known_campaigns_pdf.predicted_ctr, *outcomes) < log_loss(
        baseline_ctr, *outcomes
    )


def test_conversion_rate_model_halves_mean_baseline_error(spark, large_sample_dir):
    train_pdf, holdout_pdf = held_out(
        large_sample_dir, date(2024, 2, 27), "n_conversions BETWEEN 0 AND n_prints"
    )
    predictions_pdf = modelling.conversion_rate_model(
        spark, large_sample_dir
    ).toPandas()
    assert (
        predictions_pdf.set_index(KEY).n_conversions.to_dict()
        == holdout_pdf.n_conversions.to_dict()
    )

    def weighted_squared_error(rate):
        return (
            predictions_pdf.n_prints
            * (rate - predictions_pdf.n_conversions / predictions_pdf.n_prints) ** 2
        ).sum()

    assert weighted_squared_error(
        predictions_pdf.predicted_cvr
    ) < 0.5 * weighted_squared_error(
        train_pdf.n_conversions.sum() / train_pdf.n_prints.sum()
    )


@pytest.mark.parametrize(
    "predict", [rates.predict_new_creatives, rates.predict_conversion_rates]
)
def test_predictions_avoid_target_leakage_and_handle_empty_history(spark, predict):
    def predict_rate(history, successes):
        holdout_row = fact_row(
            DAY, "10", 10, successes, successes, creative_id=AD["creative_id"] + 1
        )
        return predict(make_facts_df(spark, [*history, holdout_row]), DAY).first()[-1]

    assert predict_rate([fact_row(day(-1))], 0) == predict_rate([fact_row(day(-1))], 10)
    assert 0 < predict_rate([], 0) < 1


def test_synthetic_bots_are_flagged_with_expected_signal(spark):
    def make_impressions(user, count):
        return [
            print_row(f"{user}-{i}", at(10), user=user, agent=f"Agent {user}")
            for i in range(count)
        ]

    def make_clicks(user, impression_indices, event_time=at(11)):
        return [
            click_row(f"{user}-{i}", event_time, user=user, agent=f"Agent {user}")
            for i in impression_indices
        ]

    rows = [
        row
        for user_id in map(str, range(600))
        for row in make_impressions(user_id, 20) + make_clicks(user_id, [0])
    ]
    rows += make_impressions("storm", 20) + make_clicks("storm", [0] * 40)
    rows += make_impressions("early", 400) + make_clicks("early", range(20), at(9))
    rows += make_impressions("blind", 400) + make_clicks("blind", range(400, 420))
    rows += make_impressions("eager", 30) + make_clicks("eager", range(30))
    rows += make_impressions("redelivered", 20) + make_clicks("redelivered", [0]) * 40
    signals_by_user = {
        "storm": "click_storm",
        "early": "early_clicks",
        "blind": "clicks_without_print",
        "eager": "click_rate",
    }
    flagged_df = suspects.compute_suspect_scores(make_log_df(spark, rows)).where(
        "suspect"
    )
    signals_by_agent = {
        f"Agent {user}": signal for user, signal in signals_by_user.items()
    }
    assert (
        dict(collect_tuples(flagged_df, "entity", "main_signal"))
        == signals_by_user | signals_by_agent
    )
