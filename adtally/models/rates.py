"""Predict click and conversion rates with hierarchical shrinkage of each group's rate towards its parent's.

Ads form a tree: site, campaign, line item, creative. A node's rate is the posterior mean of a
gamma-Poisson model whose prior is centred on its parent's rate, so a node with little or no data
falls back to its ancestors. Training is one rollup, and the model is a table that grows with the
number of ads instead of a vector that every task has to hold in memory.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.frames import filter_date_range, lookup_join, sums
from adtally.functions.literals import in_predicate
from adtally.operators.attribution import is_clicked_within, with_click_delay
from adtally.operators.events import select_clicks, select_prints
from adtally.operators.rollups import plausible
from adtally.schemas import COUNTS, CREATIVE_KEY, HOUR_KEY
from adtally.settings import DEFAULTS, Settings
from adtally.sources.scratch import materialize

# The levels of each tree from root to leaf, with their prior strength: the number of successes at which a node's own
# rate and its parent's have equal weight. Each model's values were tuned by backtesting within its own training period.
CONTEXT_LEVELS = {"placement": 100, "is_mobile": 1, "hour": 30}
AD_LEVELS = {"site": 100, "campaign_id": 100, "line_item_id": 10, "creative_id": 10}
NEW_CREATIVE_LEVELS = {"site": 100, "campaign_id": 3, "line_item_id": 100}
CONVERSION_LEVELS = {
    "site": 1,
    "campaign_id": 100,
    "line_item_id": 30,
    "creative_id": 10,
}

# When predicting a new creative, cap each sibling's effective prints at the number that yields this many clicks on
# average. This limits selection bias: the highest-volume creatives are the ones the bidder favoured.
SIBLING_CLICKS = 1

# Predictions are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-9


@dataclass(frozen=True)
class RateTree:
    """A fitted rate hierarchy over ``levels``. ``nodes`` holds each node's ``depth``, successes and exposure."""

    levels: Mapping[str, float]
    nodes: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        levels: Mapping[str, float],
        successes_sql: str,
        exposure_sql: str,
    ) -> RateTree:
        """Fit the rate of successes per unit of exposure, both given as SQL expressions on ``df``."""
        measures = [
            F.expr(f"double(sum({name})) AS {name}")
            for name in ("successes", "exposure")
        ]
        depth = F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
        leaves = df.selectExpr(
            *levels, f"{successes_sql} AS successes", f"{exposure_sql} AS exposure"
        ).groupBy(*levels)
        return cls(
            levels,
            materialize(
                leaves.agg(*measures).rollup(*levels).agg(depth, *measures), "rate-tree"
            ),
        )

    def with_rate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted rate as column ``output_col``. Null and unseen keys are supported."""
        root_rate = self.nodes.filter("depth = 0").selectExpr(
            "(successes + 0.5D) / (exposure + 1)"
        )
        df = df.withColumn(output_col, F.coalesce(root_rate.scalar(), F.lit(0.5)))
        for depth, strength in enumerate(self.levels.values(), start=1):
            join_keys = list(self.levels)[:depth]
            nodes = self.nodes.filter(f"depth = {depth}").select(
                *join_keys, "successes", "exposure"
            )
            posterior_mean = F.expr(
                f"(coalesce(successes, 0) + {strength}) / (coalesce(exposure, 0) + {strength} / {output_col})"
            )
            df = (
                lookup_join(df, nodes, join_keys)
                .withColumn(output_col, posterior_mean)
                .drop("successes", "exposure")
            )
        return df


@dataclass(frozen=True)
class ClickModel:
    """Models an impression's click probability as its context's click rate times an ad-specific factor."""

    context: RateTree
    ads: RateTree

    @classmethod
    def fit(cls, examples: DataFrame) -> ClickModel:
        """Train on the output of :func:`build_click_examples`."""
        context = RateTree.fit(examples, CONTEXT_LEVELS, "target", "1")
        return cls(
            context,
            RateTree.fit(
                context.with_rate(examples, "expected"), AD_LEVELS, "target", "expected"
            ),
        )

    def score(self, impressions: DataFrame) -> DataFrame:
        """Add ``p_click``. The ad factor is computed once per creative rather than once per impression."""
        ad_factors = self.ads.with_rate(
            impressions.select(*CREATIVE_KEY).distinct(), "ad_factor"
        )
        scored = lookup_join(
            self.context.with_rate(impressions, "expected"), ad_factors, CREATIVE_KEY
        )
        return scored.select(
            *impressions.columns,
            _clip_probability("expected * ad_factor").alias("p_click"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.context.nodes.write.parquet(f"{path}/context")
        self.ads.nodes.write.parquet(f"{path}/ads")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickModel:
        """Read a model written by :meth:`save`."""
        context_nodes, ad_nodes = (
            spark.read.parquet(f"{path}/{tree_name}")
            for tree_name in ("context", "ads")
        )
        return cls(
            RateTree(CONTEXT_LEVELS, context_nodes), RateTree(AD_LEVELS, ad_nodes)
        )


def select_impressions(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cleaned prints with the features :class:`ClickModel` needs: ``placement`` and ``is_mobile``."""
    prints = select_prints(log, settings, extra=["placement", "user_agent"])
    return prints.selectExpr(
        "* EXCEPT (user_agent)", "contains(user_agent, 'Mobi') AS is_mobile"
    )


def build_click_examples(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate the output of :func:`select_impressions` and add the ``target`` label.

    Duplicates with conflicting context resolve to the minimum ``(placement, is_mobile)``.
    """
    return (
        with_click_delay(
            select_impressions(log, settings), select_clicks(log, settings)
        )
        .groupBy(
            "id", *HOUR_KEY, is_clicked_within(settings.click_window).alias("target")
        )
        .agg(F.expr("min(struct(placement, is_mobile)) AS context"))
        .select("id", *HOUR_KEY, "target", "context.*")
    )


def predict_new_creatives(
    hourly: DataFrame, split: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``predicted_ctr`` for each creative that first ran on or after ``split``, training on earlier days."""
    train, holdout = _split_totals(plausible(hourly), split, settings)
    prints_cap = train.selectExpr(
        f"{SIBLING_CLICKS}D * sum(n_prints) / (sum(n_clicks) + 1)"
    ).scalar()
    weighted_train = train.withColumn(
        "weight", 1 / (1 + F.col("n_prints") / prints_cap)
    )
    tree = RateTree.fit(
        weighted_train, NEW_CREATIVE_LEVELS, "n_clicks * weight", "n_prints * weight"
    )
    new_creatives = tree.with_rate(
        holdout.join(train, list(CREATIVE_KEY), "left_anti"), "ctr"
    )
    return new_creatives.select(
        *CREATIVE_KEY,
        "n_prints",
        "n_clicks",
        _clip_probability("ctr").alias("predicted_ctr"),
    )


def predict_conversion_rates(
    hourly: DataFrame, split: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``predicted_cvr`` for each creative that ran on or after ``split``, training on earlier days.

    The prediction is the click rate times the orders per click. Clicks are frequent enough to estimate
    creative-level differences, so the sparse orders mostly only need to capture campaign-level ones.
    """
    train, holdout = _split_totals(
        plausible(hourly, ["n_clicks", "n_conversions"]), split, settings
    )
    click_tree = RateTree.fit(train, CONVERSION_LEVELS, "n_clicks", "n_prints")
    order_tree = RateTree.fit(
        click_tree.with_rate(train, "ctr"),
        CONVERSION_LEVELS,
        "n_conversions",
        "n_prints * ctr",
    )
    return order_tree.with_rate(
        click_tree.with_rate(holdout, "ctr"), "orders_per_click"
    ).select(
        *CREATIVE_KEY,
        "n_prints",
        "n_conversions",
        _clip_probability("ctr * orders_per_click").alias("predicted_cvr"),
    )


def _split_totals(
    hourly: DataFrame, split: date, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return per-creative totals for the training period (before ``split``) and the holdout (``split`` onwards)."""
    site_hourly = hourly.filter(in_predicate("site", settings.sites))
    train, holdout = (
        filter_date_range(site_hourly, *date_range).groupBy(*CREATIVE_KEY)
        for date_range in ((None, split), (split, None))
    )
    return train.agg(*sums(*COUNTS)), holdout.agg(*sums(*COUNTS))


def _clip_probability(rate_sql: str) -> Column:
    return F.expr(
        f"least(greatest({rate_sql}, {_PROBABILITY_EPSILON}), 1 - {_PROBABILITY_EPSILON})"
    )
