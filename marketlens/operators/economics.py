"""Platform economics parameters: commission, subscription and review costs."""

from __future__ import annotations

from dataclasses import dataclass, field

from marketlens.functions.expressions import REVIEW_COSTS


@dataclass(frozen=True)
class Economics:
    """How the platform earns and what bad reviews cost it.

    commission: share of item sales (freight excluded) the platform keeps.
    monthly_fee: subscription a seller pays per month active.
    minimum_months: months billed at least, after rounding the span up.
    review_costs: cost per review row by score; other scores cost nothing.
    """

    commission: float = 0.10
    monthly_fee: float = 80.0
    minimum_months: int = 1
    review_costs: dict[int, float] = field(default_factory=lambda: dict(REVIEW_COSTS))


DEFAULT_ECONOMICS = Economics()
