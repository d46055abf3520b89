"""Tests for approximate and ML queries: estimates stay within error bounds, and models beat the baseline."""

import numpy as np
import pytest

from askline.quality.profile import approximate_cardinality
from askline.queries import (
    cleaning,
    dashboard,
    inputs,
    market,
    modelling,
    quality,
    reposts,
    runs,
    valuation,
)
from askline.schemas import FEATURES
from askline.session import run_concurrently
from tests.builders import rows
from tests.comparison import assert_same_table, run_reference_sql


@pytest.fixture(scope="module")
def listings(small_dir):
    return (
        run_reference_sql("tiered_listings", small_dir)
        .to_pandas()
        .set_index("source_order")
    )


@pytest.fixture(scope="module")
def learned(spark, small_dir):
    """Run each model training query from the raw scrape and return the results keyed by query name."""
    queries = [
        modelling.boosted_price_model,
        modelling.forest_price_model,
        modelling.ridge_price_model,
        modelling.compare_models,
        modelling.grouped_cross_validation,
        modelling.train_and_evaluate,
        modelling.feature_importance,
        modelling.explain_listings,
        modelling.global_contributions,
        valuation.value_properties,
        valuation.explain_valuations,
        modelling.describe_saved_models,
        modelling.model_performance_in_usd,
        modelling.boosted_training_log,
        runs.market_run_with_training,
        runs.market_run_from_saved_model,
        runs.published_valuations_in_usd,
    ]
    results = run_concurrently(
        spark,
        *(lambda query=query: query(spark, small_dir).toArrow() for query in queries),
    )
    return {
        query.__name__: result.to_pandas() for query, result in zip(queries, results)
    }


@pytest.fixture(scope="module")
def baseline(small_dir, listings):
    predictions = (
        run_reference_sql("median_baseline", small_dir)
        .to_pandas()
        .set_index("source_order")
    )
    return predictions.assign(log_price=np.log(listings.price_egp))


def root_mean_square(errors) -> float:
    assert np.isfinite(errors).all()
    return float(np.sqrt(np.mean(np.square(errors))))


def max_proportion_difference(sample, population) -> float:
    return (
        sample.value_counts(normalize=True)
        .sub(population.value_counts(normalize=True), fill_value=0)
        .abs()
        .max()
    )


def test_cardinality_estimates(spark, small_dir):
    exact = (
        run_reference_sql("inspect_raw_listings", small_dir)
        .to_pandas()
        .set_index("column_name")
    )
    approx = (
        quality.approx_column_cardinality(spark, small_dir)
        .toPandas()
        .set_index("column_name")
        .loc[exact.index]
    )
    assert approx.missing_count.equals(exact.missing_count)
    assert (
        (approx.approx_unique_count - exact.unique_count).abs()
        <= np.maximum(0.05 * exact.unique_count, 1)
    ).all()


def test_cardinality_estimates_ignore_duplicates_and_row_order(spark, small_dir):
    scrape_df = inputs.scrape(spark, small_dir)
    shuffled_df = scrape_df.union(scrape_df).repartition(5, "title")
    estimates = [
        rows(approximate_cardinality(df).drop("missing_count"))
        for df in (scrape_df, shuffled_df)
    ]
    assert estimates[0] == estimates[1]


def test_quantile_estimates(spark, small_dir, listings):
    estimates = market.approx_location_quantiles(spark, small_dir).collect()
    assert (
        len(estimates)
        == 1
        + listings.market_region.nunique()
        + listings.groupby(["market_region", "town"]).ngroups
    )
    for row in estimates:
        in_scope = (
            listings.market_region.eq(row.market_region) | (row.scope == "market")
        ) & (listings.town.eq(row.town) | (row.scope != "town"))
        unit_prices = listings.price_per_sqm[in_scope]
        assert row.listings == len(unit_prices)
        for percentile in (5, 25, 50, 75, 95):
            assert (unit_prices < row[f"p{percentile:02}"]).sum() <= (
                percentile + 1
            ) / 100 * len(unit_prices) + 1
            assert (unit_prices <= row[f"p{percentile:02}"]).sum() >= (
                percentile - 1
            ) / 100 * len(unit_prices) - 1


def test_percentile_estimates(spark, small_dir, listings, either_size):
    approx = (
        cleaning.approx_market_tiers(spark, small_dir)
        .toPandas()
        .set_index("source_order")
        .loc[listings.index]
    )
    unit_prices = listings.price_per_sqm
    by_town, by_region = (
        unit_prices.groupby([listings[column], listings.property_type])
        for column in ("town", "market_region")
    )
    uses_town = by_town.transform("size") >= 30
    for estimate, groups, mask in (
        (
            approx.global_ppsqm_percentile,
            unit_prices.groupby(lambda _: 0),
            unit_prices > 0,
        ),
        (approx.segment_ppsqm_percentile, by_town, uses_town),
        (approx.segment_ppsqm_percentile, by_region, ~uses_town),
    ):
        lower = (groups.rank("min") - 1) / groups.transform("size")
        upper = groups.rank("max", pct=True)
        assert estimate.between(lower - 0.01, upper + 0.01)[mask].all()
    assert approx.sort_values(
        "price_per_sqm"
    ).global_ppsqm_percentile.is_monotonic_increasing


def test_approximate_pairs_equal_exact_and_strong_matches(spark, small_dir):
    pairs = run_reference_sql("similar_listing_pairs", small_dir).select(
        ["left_order", "right_order", "match_rule"]
    )
    expected = pairs.filter(
        [rule != "balanced" for rule in pairs["match_rule"].to_pylist()]
    )
    assert_same_table(reposts.approx_repost_pairs(spark, small_dir).toArrow(), expected)


def test_approximate_comparables(spark, small_dir):
    keys = ["subject_id", "list_rank"]
    exact = (
        run_reference_sql("comparable_listings", small_dir)
        .to_pandas()
        .set_index(keys)
        .sort_index()
    )
    approx = (
        valuation.approx_comparable_listings(spark, small_dir)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    assert approx.index.equals(exact.index)
    assert (
        (1 / approx.similarity_score - 1 / exact.similarity_score)
        .between(-1e-9, 0.05)
        .all()
    )


def test_samples_match_population_distribution(spark, large_dir):
    population = run_reference_sql("tiered_listings", large_dir).to_pandas()
    sample = market.area_price_sample(spark, large_dir).toPandas()
    assert sample.source_order.nunique() == len(sample) == 4_000
    assert (
        max_proportion_difference(sample.property_type, population.property_type) < 0.04
    )
    assert (
        sample.source_order <= population.source_order.median()
    ).mean() == pytest.approx(0.5, abs=0.04)

    points = dashboard.map_points(spark, large_dir).toArrow().to_pandas()
    for filter_row in inputs.dashboard_filters(spark, large_dir).collect():
        candidates = population.dropna(subset=["lat", "lon"])
        for selected, name in (
            (filter_row.regions, "market_region"),
            (filter_row.towns, "town"),
        ):
            candidates = (
                candidates[candidates[name].isin(selected)] if selected else candidates
            )
        actual = points[points.filter_id == filter_row.filter_id]
        assert (
            len(actual)
            == len(set(actual.source_order) & set(candidates.source_order))
            == min(len(candidates), 3_000)
        )
        if len(actual):
            assert (
                max(
                    max_proportion_difference(actual[name], candidates[name])
                    for name in ("town", "market_tier")
                )
                < 0.05
            )
            assert set(actual.centre_lat) == {actual.lat.median()}


@pytest.mark.parametrize(
    ("model", "bar"), [("ridge", 0.9), ("forest", 0.95), ("boosted", 0.9)]
)
def test_models_beat_baseline_on_validation_split(learned, baseline, model, bar):
    holdout = baseline[baseline.data_split == "validation"]
    predictions = learned[f"{model}_price_model"]
    assert sorted(predictions.source_order) == sorted(holdout.index)
    rmse = root_mean_square(predictions.log_price - predictions.predicted_log_price)
    assert rmse < bar * root_mean_square(
        holdout.log_price - holdout.train_fit_log_price
    )
    comparison = learned["compare_models"].set_index("model").sort_values("list_rank")
    assert comparison.mae_egp.is_monotonic_increasing
    assert comparison.mae_egp[model] == pytest.approx(
        (np.exp(predictions.log_price) - np.exp(predictions.predicted_log_price))
        .abs()
        .mean()
    )


def test_final_model_beats_baseline_on_test_split(learned, baseline):
    holdout = baseline[baseline.data_split == "test"]
    predictions = learned["train_and_evaluate"]
    assert sorted(predictions.source_order) == sorted(holdout.index)
    rmse = root_mean_square(
        np.log(predictions.price_egp / predictions.predicted_fair_price)
    )
    assert rmse < 0.9 * root_mean_square(
        holdout.log_price - holdout.final_fit_log_price
    )
    assert (predictions.pricing_status == "Fairly priced").mean() == pytest.approx(
        0.9, abs=0.06
    )


def test_training_log_covers_all_rows_and_rounds(learned, baseline):
    log, predictions = learned["boosted_training_log"], learned["boosted_price_model"]
    (best_rounds,) = {*log.best_rounds, *predictions.best_rounds}
    assert log.leaf_value.to_numpy() == pytest.approx(
        0.055 * log.residual_sum / (log.records + 5)
    )
    leaf_total = log.records * log.leaf_value
    log = log.assign(
        added=leaf_total,
        saved=2 * log.leaf_value * log.residual_sum - leaf_total * log.leaf_value,
    )
    sums, errors = (
        aggregate(log.groupby(["fit", "round_no"]))
        for aggregate in (lambda g: g.sum(), lambda g: g.max())
    )
    fits = {
        "search": (["train"], min(best_rounds + 60, 380)),
        "final": (["train", "validation"], max(best_rounds, 100)),
    }
    for fit, (splits, rounds) in fits.items():
        targets = baseline.log_price[baseline.data_split.isin(splits)]
        fit_sums = sums.loc[fit]
        assert fit_sums.index.tolist() == list(range(1, rounds + 1)) and set(
            fit_sums.records
        ) == {len(targets)}
        assert fit_sums.residual_sum.to_numpy() == pytest.approx(
            fit_sums.added - fit_sums.added.cumsum(), abs=1e-6
        )
        mse = targets.var(ddof=0) - fit_sums.saved.cumsum() / len(targets)
        assert errors.fit_rmse[fit].to_numpy() == pytest.approx(np.sqrt(mse))
    assert (
        errors.validation_mae["search"].idxmin() == best_rounds
        and errors.validation_mae["final"].isna().all()
    )
    holdout_rmse = root_mean_square(
        predictions.log_price - predictions.predicted_log_price
    )
    assert errors.validation_rmse["search", best_rounds] == pytest.approx(holdout_rmse)


def test_boosted_model_beats_baseline_in_both_folds(learned, small_dir):
    metrics = (
        learned["grouped_cross_validation"].set_index(["model", "fold"]).sort_index()
    )
    assert (metrics.mae_egp["boosted"] < metrics.mae_egp["baseline"]).all()
    fold_sizes = (
        run_reference_sql("grouped_folds", small_dir)
        .to_pandas()
        .groupby("fold")
        .listings.sum()
    )
    assert metrics.records["boosted"].tolist() == fold_sizes.tolist()


def test_contributions_sum_to_final_model_predictions(learned):
    contribs = learned["explain_listings"]
    by_listing = contribs.groupby("source_order")
    assert (
        set(by_listing.size()) == {len(FEATURES)}
        and contribs.base_log_price.nunique() == 1
    )
    log_predictions = np.log(
        learned["train_and_evaluate"]
        .set_index("source_order")
        .predicted_fair_price.sort_index()
    )
    totals = by_listing.contribution.sum() + by_listing.base_log_price.first()
    assert totals.tolist() == pytest.approx(log_predictions.tolist(), abs=1e-9)
    means = learned["global_contributions"].set_index("feature").mean_abs_contribution
    assert means.to_dict() == pytest.approx(
        contribs.contribution.abs().groupby(contribs.feature).mean().to_dict()
    )
    importance = learned["feature_importance"].set_index("feature")
    assert (
        importance.importance.sum() == pytest.approx(100)
        and importance.list_rank["area_sqm"] <= 3
    )


def test_every_accepted_subject_is_valued_and_explained(learned, small_dir):
    valuations = learned["value_properties"].set_index("subject_id").sort_index()
    confidence = (
        run_reference_sql("subject_confidence", small_dir)
        .to_pandas()
        .set_index("subject_id")
        .sort_index()
    )
    assert valuations[confidence.columns].equals(confidence)
    assert (valuations.lower_price > 0).all() and np.ptp(
        valuations.upper_price / valuations.predicted_price
    ) < 1e-9
    explanations = learned["explain_valuations"].sort_values(
        ["subject_id", "list_rank"]
    )
    assert explanations.list_rank.tolist() == list(range(1, 9)) * len(valuations)
    assert (
        explanations.contribution.abs()
        .groupby(explanations.subject_id)
        .is_monotonic_decreasing.all()
    )


def test_trained_run_matches_baseline_run_with_lower_error(learned, small_dir):
    baseline_mart = (
        run_reference_sql("market_run_with_baseline", small_dir)
        .to_pandas()
        .set_index("source_order")
        .sort_index()
    )
    trained_mart = (
        learned["market_run_with_training"].set_index("source_order").sort_index()
    )
    shared_columns = ["data_split", "market_tier", "model_confidence", "title"]
    assert trained_mart[shared_columns].equals(baseline_mart[shared_columns])
    residuals = [
        np.log(df.price_egp / df.predicted_fair_price)[df.data_split == "test"]
        for df in (trained_mart, baseline_mart)
    ]
    assert root_mean_square(residuals[0]) < 0.9 * root_mean_square(residuals[1])

    scored = (
        learned["market_run_from_saved_model"].set_index("rescrape_id").sort_index()
    )
    expected = (
        run_reference_sql("newer_listings", small_dir)
        .to_pandas()
        .set_index("source_order")
        .sort_index()
    )
    assert (
        scored.tier_score.to_dict() == expected.tier_score.to_dict()
        and scored.data_split.isna().all()
    )
    assert root_mean_square(
        np.log(scored.price_egp / scored.predicted_fair_price)
    ) < 0.9 * root_mean_square(residuals[1])


def test_saved_models_record_training_metadata(learned, baseline, small_dir):
    metadata = learned["describe_saved_models"].set_index("model")
    baseline_meta = metadata.loc["baseline"]
    boosted_meta = metadata.loc["boosted"]
    for split, size in baseline.data_split.value_counts().items():
        assert set(metadata[f"{split}_rows"]) == {size}
    expected = (
        run_reference_sql("holdout_metrics", small_dir)
        .to_pandas()
        .set_index("data_split")
        .loc["test"]
        .to_dict()
    )
    expected |= run_reference_sql("calibrate_interval", small_dir).to_pylist()[0]
    for metric in (
        "q05",
        "q95",
        "mae_egp",
        "rmse_egp",
        "r2",
        "median_ae_egp",
        "mape",
        "smape",
    ):
        assert baseline_meta[metric] == pytest.approx(expected[metric])
    assert (baseline_meta.features, boosted_meta.features) == (
        "town, property_type",
        ", ".join(FEATURES),
    )
    assert np.isnan(baseline_meta.rounds) and 100 <= boosted_meta.rounds <= 380
    assert (
        boosted_meta.random_seed,
        boosted_meta.max_depth,
        boosted_meta.learning_rate,
    ) == (42, 7, 0.055)
    test_df = learned["train_and_evaluate"]
    assert boosted_meta.rmse_log == pytest.approx(
        root_mean_square(np.log(test_df.price_egp / test_df.predicted_fair_price))
    )


def test_usd_metrics_match_egp_metrics_at_exchange_rate(learned):
    usd_metrics = learned["model_performance_in_usd"].set_index(["data_split", "model"])
    egp_metrics = learned["compare_models"].set_index("model")
    assert (48 * usd_metrics.mae_usd["validation"]).to_dict() == pytest.approx(
        egp_metrics.mae_egp.to_dict()
    )
    assert usd_metrics.r2["validation"].to_dict() == pytest.approx(
        egp_metrics.r2.to_dict()
    )
    assert len(usd_metrics) == 5 and usd_metrics.records["test", "boosted"] == len(
        learned["train_and_evaluate"]
    )
    assert 48 * usd_metrics.mae_usd["test", "boosted"] == pytest.approx(
        learned["train_and_evaluate"].absolute_error.mean()
    )


def test_usd_valuations_use_comparables_from_published_mart(learned, small_dir):
    report = (
        learned["published_valuations_in_usd"]
        .set_index(["line_no", "subject_id"])
        .sort_index()
    )
    mart = (
        run_reference_sql("market_run_with_baseline", small_dir)
        .to_pandas()
        .set_index("source_order")
    )
    comparables = report.drop(0)
    assert (
        comparables.price_usd.tolist()
        == (mart.price_egp[comparables.source_order] / 48).tolist()
    )
    assert sorted(report.loc[0].index) == sorted(learned["value_properties"].subject_id)
    assert (
        report.source_order[0].isna().all()
        and 0.75 < (report.price_usd[0] / report.price_usd[1]).median() < 1.33
    )
