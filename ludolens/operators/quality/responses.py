"""Validate app details responses before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.operators.core.reshape import explode_records, optional_struct

# App types that the store is known to list.
KNOWN_TYPES = ("game", "dlc", "demo", "advertising", "mod", "video", "software")

# Expected release date formats, matched at the start of the string.
_MONTH_PATTERN = r"[\p{L}\p{N}_]{3}"
DATE_PREFIX_PATTERNS = (
    rf"\d{{1,2}} {_MONTH_PATTERN}, \d{{4}}",
    rf"{_MONTH_PATTERN} \d{{1,2}}, \d{{4}}",
    r"\d{4}-\d{2}-\d{2}",
    r"\d{1,2}/\d{1,2}/\d{4}",
)


def find_detail_issues(details: DataFrame) -> DataFrame:
    """Return one row per fetch and violated rule, with its severity. Expects usable, flattened details."""
    name = F.col("name")
    app_type = F.col("type")
    release_date = F.col("release_date_text")
    price_overview = F.col("price_overview")
    initial_price = F.col("price_initial")
    final_price = F.col("price_final")
    symbol_count = F.length(
        F.regexp_replace(name, r"[\p{L}\p{N}\p{IsWhite_Space}]+", "")
    )
    has_both_prices = (
        price_overview["initial"].isNotNull() & price_overview["final"].isNotNull()
    )
    has_numeric_prices = initial_price.isNotNull() & final_price.isNotNull()
    critical_rules = {"missing_name": name.isNull(), "missing_type": app_type.isNull()}
    warning_rules = {
        "odd_name": 2 * symbol_count > F.length(name),
        "unknown_type": ~F.lower(app_type).isin(*KNOWN_TYPES),
        "price_incomplete": price_overview.isNotNull()
        & ~(has_both_prices & price_overview["currency"].isNotNull()),
        "price_not_numeric": has_both_prices & ~has_numeric_prices,
        "price_negative": has_numeric_prices
        & ((initial_price < 0) | (final_price < 0)),
        "price_raised": final_price > initial_price,
        "odd_date": (release_date != "")
        & ~release_date.rlike(rf"\A(?:{'|'.join(DATE_PREFIX_PATTERNS)})"),
    }
    issues = [
        optional_struct(is_violated, rule=rule, severity=severity)
        for severity, rules in (
            ("critical", critical_rules),
            ("warning", warning_rules),
        )
        for rule, is_violated in rules.items()
    ]
    # Deduplicate redelivered responses last, so only the small set of issues is shuffled.
    return explode_records(details, issues, keep=["fetch_id", "app_id"]).distinct()
