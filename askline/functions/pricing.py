"""SQL expressions for market tier, pricing status and confidence level."""

from __future__ import annotations

from askline.config import TIERS, ConfidenceRules, TierRules
from askline.functions.sql import case_when, number, text

# exp(ln(x)) does not always round-trip, so amounts within this relative tolerance are treated as equal.
RELATIVE_TOLERANCE = 1e-9


def difference(left: str, right: str) -> str:
    """Compute ``left - right``, or exactly 0 if they are equal within floating-point tolerance."""
    tolerance = f"{number(RELATIVE_TOLERANCE)} * greatest(abs({left}), abs({right}))"
    return f"IF(abs({left} - {right}) <= {tolerance}, 0D, {left} - {right})"


def tier_columns(
    global_percentile: str, segment_percentile: str, rules: TierRules
) -> dict[str, str]:
    """Build ``tier_score`` and ``market_tier``. A score equal to a threshold falls in the lower tier."""
    score = (
        f"({number(rules.global_weight)} * ({global_percentile})"
        f" + {number(rules.segment_weight)} * ({segment_percentile}))"
    )
    conditions = [
        *(f"{score} <= {number(threshold)}" for threshold in rules.cuts),
        f"{score} IS NOT NULL",
    ]
    return {
        "tier_score": score,
        "market_tier": case_when(zip(conditions, map(text, TIERS))),
    }


def pricing_status() -> str:
    """Classify ``price_egp`` against its inclusive fair-price range; a null range gives "Fairly priced"."""
    return case_when(
        [
            (f"{difference('price_egp', 'lower_fair_price')} < 0", "'Underpriced'"),
            (f"{difference('price_egp', 'upper_fair_price')} > 0", "'Overpriced'"),
        ],
        "'Fairly priced'",
    )


def confidence(support: str, unusual_feature_count: str, rules: ConfidenceRules) -> str:
    """Assign a confidence level from the number of similar listings and the number of unusual features."""
    return case_when(
        [
            (
                f"{support} >= {rules.high_support} AND {unusual_feature_count} = 0",
                "'High'",
            ),
            (
                f"{support} >= {rules.medium_support} AND {unusual_feature_count} <= 1",
                "'Medium'",
            ),
        ],
        "'Low'",
    )
