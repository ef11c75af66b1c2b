"""Prices and price bands. Amounts stay in integer cents until the last step so that sums are exact."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, column, first_match

YEN_PER_DOLLAR = 150


def cents_to_dollars(cents: ColumnOrName) -> Column:
    """Convert cents to dollars."""
    return column(cents) / 100


def effective_price_cents() -> Column:
    """Return 0 for a free game, otherwise the listed price, which may be null."""
    return F.when(F.col("is_free"), 0).otherwise(F.col("price_final"))


def paid_price_cents(cents: ColumnOrName = "price_final") -> Column:
    """Return the price if it is positive, otherwise null."""
    return F.when(column(cents) > 0, column(cents))


@dataclass(frozen=True)
class PriceBands:
    """Price bucketing scheme: a free band, one band per upper edge (in cents), and a top band that includes nulls."""

    labels: tuple[str, ...]
    edges: tuple[int, ...]
    edge_included: bool

    def index(self, cents: ColumnOrName, free: ColumnOrName | None = None) -> Column:
        """Return the zero-based band index. ``free`` is the free band's condition and defaults to a price of 0."""
        cents = column(cents)
        edge_conditions = [
            cents <= edge if self.edge_included else cents < edge for edge in self.edges
        ]
        conditions = [cents == 0 if free is None else column(free), *edge_conditions]
        return first_match(enumerate(conditions), len(conditions))

    def label_at(self, index: ColumnOrName) -> Column:
        """Return the band label at a zero-based index."""
        return F.lit(list(self.labels))[column(index)]

    def label(self, cents: ColumnOrName, free: ColumnOrName | None = None) -> Column:
        """Return the band label for a price."""
        return self.label_at(self.index(cents, free))


# These schemes differ intentionally: each report retains the bands its users are familiar with.
YEN_LABELS = (
    "無料",
    "低価格帯 (¥0-750)",
    "中価格帯 (¥750-2,250)",
    "高価格帯 (¥2,250-4,500)",
    "プレミアム (¥4,500+)",
)
MARKET_BANDS = PriceBands(
    ("Free", "Budget ($0-5)", "Mid-range ($5-15)", "Premium ($15-30)", "AAA ($30+)"),
    (500, 1500, 3000),
    edge_included=False,
)
BUDGET_BANDS = MARKET_BANDS.labels[:2]
TREND_RANGES = PriceBands(
    ("Free", "$0-$5", "$5-$10", "$10-$20", "$20-$30", "$30+"),
    (500, 1000, 2000, 3000),
    edge_included=True,
)
VIEW_CATEGORIES = PriceBands(YEN_LABELS, (500, 1500, 3000), edge_included=False)
DASHBOARD_TIERS = PriceBands(YEN_LABELS, (500, 1500, 3000), edge_included=True)
