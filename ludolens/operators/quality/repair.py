"""Repair catalogue rows using the validator's normalisations and suggested values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.operators.core.reshape import explode_records, optional_struct
from ludolens.operators.quality import validation

# Maps each auto-fixable rule to the column that receives its suggested value.
_REPAIR_FIELD_BY_RULE = {
    "total_mismatch": "total_reviews",
    "score_range": "recommendation_score",
}
REPAIRED_FIELDS = (
    "name",
    "type",
    "developers",
    "publishers",
    *_REPAIR_FIELD_BY_RULE.values(),
)


def repair_games(games: DataFrame, current_year: int) -> DataFrame:
    """Repair and revalidate all rows, storing old values in ``before`` and changed fields in ``repaired_fields``.

    ``score_before`` and ``score_after`` are the validator's scores. A row that still has an error or a critical
    finding is flagged as ``quarantined``. The repair is idempotent.
    """
    rules = {
        rule.name: rule
        for rule in validation.consistency_rules()
        + validation.plausibility_rules(current_year)
    }
    corrections = {
        field: F.when(rules[rule_name].applies, rules[rule_name].suggested).otherwise(
            F.col(field)
        )
        for rule_name, field in _REPAIR_FIELD_BY_RULE.items()
    }
    validated = validation.with_validation_summary(games, current_year)
    validated = validated.withColumns(
        {
            "before": F.struct(*REPAIRED_FIELDS),
            "score_before": F.col("summary.quality_score"),
        }
    )
    repaired = validated.drop("summary").withColumns(
        validation.normalized_fields() | corrections
    )
    audit_columns = {
        "repaired_fields": F.array_compact(
            F.array(*(F.when(_is_changed(field), field) for field in REPAIRED_FIELDS))
        ),
        "score_after": F.col("summary.quality_score"),
        "quarantined": F.col("summary.fix_errors")
        | F.col("summary.fix_required_fields"),
    }
    return (
        validation.with_validation_summary(repaired, current_year)
        .withColumns(audit_columns)
        .drop("summary")
    )


def build_change_log(repaired: DataFrame) -> DataFrame:
    """Return one row per ``app_id`` and changed ``field``, with old and new values as strings (JSON for arrays)."""

    def build_change_record(field: str) -> Column:
        is_array = dict(repaired.dtypes)[field].startswith("array")
        old_value, new_value = (
            F.to_json(name) if is_array else F.col(name).cast("string")
            for name in (f"before.{field}", field)
        )
        return optional_struct(
            _is_changed(field), field=field, old_value=old_value, new_value=new_value
        )

    return explode_records(
        repaired, map(build_change_record, REPAIRED_FIELDS), keep=["app_id"]
    )


def _is_changed(field: str) -> Column:
    return ~F.col(field).eqNullSafe(F.col(f"before.{field}"))
