"""Row-level validation rules for catalogue records."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolens.functions.indie import MAJOR_PUBLISHERS
from ludolens.functions.lists import any_contains_keyword, size_or_zero
from ludolens.functions.logic import is_true, alias_columns, fill_null
from ludolens.functions.numbers import percent
from ludolens.functions.pricing import cents_to_dollars
from ludolens.functions.ratings import sum_review_counts
from ludolens.functions.text import trim_white_space
from ludolens.operators.core.reshape import explode_records, optional_struct

# Quality score penalty per severity, in tenths.
SEVERITY_PENALTIES = {"info": 0, "warning": 2, "error": 6, "critical": 10}
# Maximum string length per field, in code points.
MAX_LENGTHS = {"name": 500, "short_description": 1000, "detailed_description": 50_000}
MIN_DESCRIPTION_LENGTH = 10
EARLIEST_RELEASE_YEAR = 1990
MAX_RELEASE_YEARS_AHEAD = 2
# A field with at least this many findings in one record gets its own step in the repair advice.
FIELD_ISSUE_THRESHOLD = 3
_YEAR_PATTERN = r"(?<![\p{L}\p{N}_])(?:19|20)[0-9]{2}(?![\p{L}\p{N}_])"


@dataclass(frozen=True)
class Rule:
    """A validation rule for one field, with its trigger condition and optional original and suggested values."""

    name: str
    field: str
    severity: str
    message: str
    applies: Column
    original: Column | None = None
    suggested: Column | None = None


def apply_rules(
    games: DataFrame, rules: Iterable[Rule], value_type: str = "string"
) -> DataFrame:
    """Return one row per app and triggered rule, evaluated in a single pass without a shuffle."""
    findings = [
        optional_struct(
            rule.applies,
            rule=rule.name,
            field_name=rule.field,
            severity=rule.severity,
            message=rule.message,
            original_value=F.lit(rule.original).cast(value_type),
            suggested_value=F.lit(rule.suggested).cast(value_type),
        )
        for rule in rules
    ]
    return explode_records(games, findings, keep=["app_id"])


def _concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Join the names whose condition is true into a comma-separated string, preserving order."""
    return F.concat_ws(
        ", ", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _exceeds_max_length(field: str) -> Column:
    # Check the byte length first: it is cheap and is an upper bound on the code point count.
    return (F.octet_length(field) > MAX_LENGTHS[field]) & (
        F.length(field) > MAX_LENGTHS[field]
    )


def _failed_fields() -> Column:
    def contains_null(field: str) -> Column:
        return (
            size_or_zero(F.array_intersect(field, F.array(F.lit(None).cast("string"))))
            > 0
        )

    return _concat_matching_names(
        {
            "app_id": F.col("app_id") <= 0,
            "name": (trim_white_space("name") == "") | _exceeds_max_length("name"),
            "type": F.col("type").isNull(),
            "detailed_description": _exceeds_max_length("detailed_description"),
            "short_description": _exceeds_max_length("short_description"),
            "developers": contains_null("developers"),
            "publishers": contains_null("publishers"),
            "positive_reviews": F.col("positive_reviews") < 0,
            "negative_reviews": F.col("negative_reviews") < 0,
            "total_reviews": F.col("total_reviews") < 0,
            "recommendation_score": ~F.col("recommendation_score").between(0, 100),
        }
    )


def normalized_fields() -> dict[str, Column]:
    """Return expressions that trim the name, lowercase the type and clean the developer and publisher arrays.

    Array entries are trimmed and dropped if blank or null. An array with no entries left becomes null.
    """

    def clean_names(field: str) -> Column:
        non_empty_names = F.filter(
            F.transform(field, trim_white_space), lambda name: name != ""
        )
        return F.nullif(non_empty_names, F.array())

    company_columns = {
        field: clean_names(field) for field in ("developers", "publishers")
    }
    return {
        "name": trim_white_space("name"),
        "type": F.lower("type"),
        **company_columns,
    }


def validate_game_schema(games: DataFrame) -> DataFrame:
    """Return each app's schema violations along with its normalised name, type, developers and publishers."""
    failed_fields = F.col("failed")
    result_columns = alias_columns(
        is_valid=failed_fields == "",
        failed_fields=F.array_remove(F.split(failed_fields, ", "), ""),
    )
    return games.withColumn("failed", _failed_fields()).select(
        "app_id", *result_columns, *alias_columns(**normalized_fields())
    )


def schema_rules(failed_fields: Column) -> list[Rule]:
    """Return the schema pass and fail rules. Exactly one triggers per record, so each has a result to score."""
    return [
        Rule(
            "schema_valid",
            "schema",
            "info",
            "The record fits the schema.",
            failed_fields == "",
        ),
        Rule(
            "schema_invalid",
            "schema",
            "error",
            "Some fields break the schema.",
            failed_fields != "",
            failed_fields,
        ),
    ]


def with_genre_category_overlap(games: DataFrame) -> DataFrame:
    """Add ``shared_names``, the names found in both genres and categories. Required by the consistency rules."""
    overlap = F.array_intersect(
        *(F.transform(field, F.lower) for field in ("genres", "categories"))
    )
    overlap_text = F.array_join(F.sort_array(overlap), ", ")
    return games.withColumn(
        "shared_names", F.when(F.array_max(overlap).isNotNull(), overlap_text)
    )


def consistency_rules() -> list[Rule]:
    """Return the completeness and cross-field consistency rules."""
    missing_fields = _concat_matching_names(
        {
            name: size_or_zero(name) == 0
            for name in ("developers", "publishers", "genres")
        }
        | {"release_date": F.col("release_date_text").isNull()}
    )
    price = F.col("price_final")
    reported_total = fill_null("total_reviews", 0)
    expected_total = sum_review_counts()
    has_mismatch = (
        (F.col("positive_reviews") > 0) | (F.col("negative_reviews") > 0)
    ) & (reported_total != expected_total)
    overlap = F.col("shared_names")

    def build_short_text_rule(field: str) -> Rule:
        # A code point is at most four bytes, so longer strings can skip the code point count.
        is_below_byte_limit = F.octet_length(field) < 4 * MIN_DESCRIPTION_LENGTH
        is_too_short = is_below_byte_limit & F.length(field).between(
            1, MIN_DESCRIPTION_LENGTH - 1
        )
        return Rule(
            "short_text",
            field,
            "warning",
            "The description is too short to be real.",
            is_too_short,
            F.length(field),
        )

    return [
        Rule(
            "missing_required",
            "type",
            "critical",
            "A required field is missing.",
            F.col("type").isNull(),
        ),
        Rule(
            "missing_recommended",
            "metadata",
            "warning",
            "Recommended fields are missing.",
            missing_fields != "",
            missing_fields,
        ),
        build_short_text_rule("detailed_description"),
        build_short_text_rule("short_description"),
        Rule(
            "free_but_priced",
            "pricing",
            "error",
            "A free game has a price.",
            F.col("is_free") & (price > 0),
            price,
        ),
        Rule(
            "total_mismatch",
            "reviews",
            "warning",
            "The review counts do not add up.",
            has_mismatch,
            reported_total,
            expected_total,
        ),
        Rule(
            "genre_category_overlap",
            "classification",
            "info",
            "A genre is a category.",
            overlap.isNotNull(),
            overlap,
        ),
    ]


def plausibility_rules(current_year: int) -> list[Rule]:
    """Return the business rules and anomaly checks."""
    price = cents_to_dollars("price_final")
    review_count = F.col("total_reviews")
    score = F.col("recommendation_score")
    has_major_publisher = any_contains_keyword("publishers", MAJOR_PUBLISHERS)
    year = F.regexp_substr("release_date_text", F.lit(_YEAR_PATTERN)).cast("int")
    year_out_of_range = ~year.between(
        EARLIEST_RELEASE_YEAR, current_year + MAX_RELEASE_YEARS_AHEAD
    )
    score_out_of_range = ~F.isnan(score) & ~score.between(0, 100)
    clamped_score = F.when(score < 0, 0).otherwise(100)
    return [
        Rule(
            "major_publisher",
            "classification",
            "info",
            "A large publisher makes indie status doubtful.",
            has_major_publisher,
        ),
        Rule(
            "high_price",
            "pricing",
            "warning",
            "The price is above $200.",
            price > 200,
            price,
        ),
        Rule(
            "low_price",
            "pricing",
            "info",
            "The price is below $0.50.",
            (price > 0) & (price < 0.5),
            price,
        ),
        Rule(
            "odd_year",
            "release_date",
            "warning",
            "The release year is implausible.",
            year_out_of_range,
            year,
        ),
        Rule(
            "many_reviews",
            "reviews",
            "info",
            "There are over a million reviews.",
            review_count > 1_000_000,
            review_count,
        ),
        Rule(
            "score_range",
            "recommendation_score",
            "error",
            "The score is not 0 to 100.",
            score_out_of_range,
            score,
            clamped_score,
        ),
        *(
            Rule(
                "long_text",
                field,
                "warning",
                "The text is longer than allowed.",
                _exceeds_max_length(field),
                F.length(field),
            )
            for field in MAX_LENGTHS
        ),
    ]


def game_consistency_issues(games: DataFrame) -> DataFrame:
    """Return each app's consistency issues. ``detail`` is the suggested value, falling back to the original value."""
    issues = apply_rules(with_genre_category_overlap(games), consistency_rules())
    detail = F.coalesce("suggested_value", "original_value")
    return issues.select(
        "app_id", "rule", "field_name", "severity", detail.alias("detail")
    )


def game_plausibility_issues(games: DataFrame, current_year: int) -> DataFrame:
    """Return each app's business rule findings and anomalies, with numeric original and suggested values."""
    return apply_rules(
        games, plausibility_rules(current_year), value_type="double"
    ).drop("message")


def _prepare_validation(
    games: DataFrame, current_year: int
) -> tuple[DataFrame, list[Rule]]:
    """Return the games with the helper columns required for validation, and the full list of rules."""
    rules = [
        *schema_rules(F.col("failed")),
        *consistency_rules(),
        *plausibility_rules(current_year),
    ]
    return (
        with_genre_category_overlap(games).withColumn("failed", _failed_fields()),
        rules,
    )


def apply_all_rules(games: DataFrame, current_year: int) -> DataFrame:
    """Apply all validation rules, returning at least one result per app."""
    return apply_rules(*_prepare_validation(games, current_year))


def with_validation_summary(games: DataFrame, current_year: int) -> DataFrame:
    """Add a ``summary`` struct with result counts by severity, a 0-1 score and repair flags, without a shuffle."""
    prepared_games, rules = _prepare_validation(games, current_year)
    count_exprs = {
        f"{severity}_count": sum(
            is_true(rule.applies).cast("int")
            for rule in rules
            if rule.severity == severity
        )
        for severity in SEVERITY_PENALTIES
    }
    counts = {severity: F.col(f"{severity}_count") for severity in SEVERITY_PENALTIES}
    total_results = sum(counts.values())
    penalty = sum(
        counts[severity] * weight for severity, weight in SEVERITY_PENALTIES.items()
    )
    summary_columns = alias_columns(
        total_results=total_results,
        quality_score=1 - penalty / (10 * total_results),
        fix_required_fields=counts["critical"] > 0,
        fix_errors=counts["error"] > 0,
    )
    return prepared_games.withColumns(count_exprs).select(
        *games.columns, F.struct(*count_exprs, *summary_columns).alias("summary")
    )


def build_repair_advice(results: DataFrame) -> DataFrame:
    """Return the critical messages and recommended repair steps for each app that needs repair."""
    is_critical = F.col("severity") == "critical"
    findings = results.filter(F.col("rule") != "schema_valid")
    findings_by_field = findings.groupBy("app_id", "field_name").agg(
        *alias_columns(
            findings=F.count("*"),
            errors=F.count_if(F.col("severity") == "error"),
            messages=F.collect_list(
                F.when(is_critical, F.concat_ws(": ", "field_name", "message"))
            ),
        )
    )
    field_advice = F.when(
        F.col("findings") >= FIELD_ISSUE_THRESHOLD,
        F.format_string("Rework %s.", "field_name"),
    )
    messages = F.sort_array(F.flatten(F.collect_list("messages")))
    general_advice = F.array(
        F.when(F.size(messages) > 0, "Fill in the required fields."),
        F.when(F.sum("errors") > 0, "Correct the errors."),
    )
    repair_steps = F.concat(
        F.array_compact(general_advice), F.sort_array(F.collect_list(field_advice))
    )
    advice_by_app = findings_by_field.groupBy("app_id").agg(
        *alias_columns(critical_messages=messages, advice=repair_steps)
    )
    return advice_by_app.filter(F.size("advice") > 0)


def count_apps_by_rule(results: DataFrame) -> DataFrame:
    """Count the matching apps per rule and field, with their ``share`` of all apps as a percentage."""
    counts = results.groupBy("rule", "field_name", "severity").agg(
        F.count("*").alias("apps")
    )
    # Every app has exactly one schema result. The unpartitioned window is safe as it holds one row per rule.
    total_apps = F.sum(F.when(F.col("field_name") == "schema", F.col("apps"))).over(
        Window.partitionBy()
    )
    return counts.withColumn("share", percent("apps", total_apps))
