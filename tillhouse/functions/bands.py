"""Expressions that bucket customers into spend tiers and sales lines into discount bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum spend for each tier. Spend below every threshold falls into the base tier.
SPEND_TIERS = {"Platinum": 100_000, "Gold": 50_000, "Silver": 20_000}
BASE_TIER = "Bronze"

# Inclusive upper bound of each discount band, in ascending order.
DISCOUNT_BANDS = {"No Discount": 0.0, "1-10%": 0.1, "11-20%": 0.2, "20%+": 1.0}
# Discounts at or below this value are data entry errors and are not assigned a band.
DISCOUNT_FLOOR = -0.01


def spend_tier(spend: Column, tiers: Mapping[str, int] = SPEND_TIERS) -> Column:
    """Return the highest tier that ``spend`` qualifies for. Null spend maps to the base tier."""
    tiers_desc = sorted(tiers, key=tiers.get, reverse=True)
    tier_exprs = [F.when(spend >= tiers[tier], tier) for tier in tiers_desc]
    return F.coalesce(*tier_exprs, F.lit(BASE_TIER))


def discount_band_number(discount: Column) -> Column:
    """Return the 1-based band number, or null if the discount is null or out of range."""
    band_exprs = [
        F.when(discount <= upper_bound, band_number)
        for band_number, upper_bound in enumerate(DISCOUNT_BANDS.values(), start=1)
    ]
    return F.when(discount > DISCOUNT_FLOOR, F.coalesce(*band_exprs))


def discount_band_label(band_number: Column) -> Column:
    """Return the label for a 1-based band number."""
    return F.element_at(F.lit(list(DISCOUNT_BANDS)), band_number)
