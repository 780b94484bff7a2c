"""Plans that fit and apply the statistical models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.frames import filter_date_range
from adtally.models import daypart, dividers, priors, rates, suspects, uncertainty
from adtally.plans.common import FACTS_TODAY
from adtally.plans.estimation import creative_posteriors
from adtally.schemas import HOUR_KEY
from adtally.settings import DEFAULTS, Settings
from adtally.sources.inputs import read_input, read_log
from adtally.sources.scratch import materialize, scratch_folder

# Default train/test split date for each model. The split date is the first day of the test set.
CLICK_SPLIT = date(2024, 3, 7)
NEW_CREATIVE_SPLIT = date(2024, 2, 20)
CONVERSION_SPLIT = date(2024, 2, 27)


def posterior_intervals(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each creative's estimated rate with its 95% credible interval."""
    return uncertainty.compute_credible_intervals(
        creative_posteriors(spark, data_dir, today, settings)
    )


def best_creative_probability(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each creative's probability of being best in its line item (its Thompson sampling traffic share)."""
    return uncertainty.best_creative_probability(
        creative_posteriors(spark, data_dir, today, settings)
    )


def leader_traffic_share(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report whether each line item's top-ranked creative received most of its recent prints."""
    posteriors = creative_posteriors(spark, data_dir, today, settings)
    hourly_counts = read_input(spark, data_dir, "hourly_counts")
    return uncertainty.leader_traffic_share(
        posteriors, hourly_counts, today, settings.window_days
    )


def divider_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest line item defaults at five prior strengths against new creatives' first days, to tune ``divider``."""
    hourly_counts = read_input(spark, data_dir, "hourly_counts")
    return dividers.divider_backtest(
        hourly_counts, minimum_prints=settings.minimum_prints
    )


def fit_site_priors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a Beta prior to each site's CTRs, as a more informative alternative to the uniform prior."""
    return priors.fit_site_priors(
        read_input(spark, data_dir, "hourly_counts"), settings
    )


def hour_adjusted_ctr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each creative's CTR adjusted for hour-of-day effects, so that creatives are comparable."""
    return daypart.compute_hour_adjusted_ctr(
        read_input(spark, data_dir, "hourly_counts"), settings.sites
    )


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    split: date = CLICK_SPLIT,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a click probability model, then score the impressions from ``split`` onward."""
    model_dir = model_dir or scratch_folder(spark, "click-model").path
    examples = materialize(
        rates.build_click_examples(read_log(spark, data_dir), settings),
        "click-examples",
    )
    rates.ClickModel.fit(filter_date_range(examples, None, split)).save(model_dir)
    predictions = rates.ClickModel.load(spark, model_dir).score(
        filter_date_range(examples, split, None)
    )
    return predictions.select("id", *HOUR_KEY, "target", "p_click")


def new_creative_ctr_model(
    spark: SparkSession,
    data_dir: str,
    split: date = NEW_CREATIVE_SPLIT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the predicted and actual CTR of creatives with no history."""
    return rates.predict_new_creatives(
        read_input(spark, data_dir, "hourly_counts"), split, settings
    )


def conversion_rate_model(
    spark: SparkSession,
    data_dir: str,
    split: date = CONVERSION_SPLIT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each creative's predicted and actual conversion rate from ``split`` onward."""
    return rates.predict_conversion_rates(
        read_input(spark, data_dir, "hourly_counts"), split, settings
    )


def suspect_traffic_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each user and user agent that passes the bot filter for bot-like click behaviour."""
    return suspects.compute_suspect_scores(read_log(spark, data_dir), settings)
