"""Quality jobs: data profiling, integrity checks and record validation."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.operators.core.reshape import union_all
from ludolens.operators.market.developers import most_active_developers
from ludolens.operators.quality import (
    integrity,
    profile,
    repair,
    responses,
    status,
    validation,
)
from ludolens.plans import DEFAULT_AS_OF
from ludolens.plans.inputs import read_details, read_exports
from ludolens.plans.reporting import write_report
from ludolens.session import materialize_as_table
from ludolens.sources.rejects import filter_valid
from ludolens.sources.tables import read_games, read_table
from ludolens.sources.warehouse import Warehouse, replace

DEFAULT_YEAR = datetime.fromisoformat(DEFAULT_AS_OF).year

# Key column of each table that may contain duplicates from repeated deliveries or loads.
_KEYED_TABLES = {
    "games": "app_id",
    "detail_payloads": "fetch_id",
    "review_payloads": "fetch_id",
    "request_log": "request_id",
}


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the basic, distribution and freshness metrics as one report and return its findings and recommendations."""
    sections = {
        "basic": profile.quality_basic_score,
        "distribution": profile.quality_distribution,
        "freshness": partial(profile.quality_freshness, as_of=as_of),
    }
    warehouse = Warehouse(spark, output_dir)
    games = read_games(spark, data_dir)
    return write_report(warehouse, "quality", games, sections, profile.quality_findings)


def catalogue_status_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the catalogue status; also write the most reviewed games, newest games and top developers."""
    games = read_games(spark, data_dir)
    writes = replace(
        catalogue_status=status.catalogue_status(games),
        catalogue_most_reviewed=status.most_reviewed_games(games),
        catalogue_recently_added=status.recently_added_games(games),
        catalogue_most_active_developers=most_active_developers(games),
    )
    return Warehouse(spark, output_dir).save(*writes)["catalogue_status"]


def most_reviewed_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` apps by review count, with their first developer and first three genres."""
    return status.most_reviewed_games(read_games(spark, data_dir), k)


def recently_added_games(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` apps most recently added to the catalogue, with the date added."""
    return status.recently_added_games(read_games(spark, data_dir), k)


def quality_basic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and implausible values and compute quality scores from them."""
    return profile.quality_basic_score(read_games(spark, data_dir))


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the price, review count and platform distributions used by the anomaly rules."""
    return profile.quality_distribution(read_games(spark, data_dir))


def quality_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Compute catalogue freshness metrics and flag stalled collection."""
    return profile.quality_freshness(read_games(spark, data_dir), as_of)


def column_completeness(
    spark: SparkSession, data_dir: str, table: str = "games"
) -> DataFrame:
    """Count the null, empty and populated values in each column of an input table."""
    return profile.column_completeness(read_table(spark, data_dir, table))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps with inconsistent or out-of-range prices or review counts."""
    return integrity.constraint_violations(read_games(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose price or review count is an outlier by the interquartile range (IQR) rule."""
    return integrity.iqr_outliers(read_games(spark, data_dir))


def orphan_review_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps that have review snapshots but are not in the catalogue."""
    return integrity.orphan_review_snapshots(
        read_table(spark, data_dir, "game_reviews"), read_games(spark, data_dir)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the catalogue, the raw responses and the request log."""
    return union_all(
        integrity.repeated_keys(read_table(spark, data_dir, table), key).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, key in _KEYED_TABLES.items()
    )


def audit_export_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit JSON exports for duplicate app ids, missing values and malformed numeric fields before import."""
    files = read_exports(
        spark, data_dir, fields=dict.fromkeys(integrity.AUDITED_FIELDS, "variant")
    )
    return integrity.audit_number_fields(
        files.select(F.explode("entries").alias("entry")).select("entry.*")
    )


def validate_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    current_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Apply all validation rules and return each app's quality score.

    Writes the issues to ``validation_issues`` and the scores to ``validation_summaries``.
    """
    games = read_games(spark, data_dir)
    summaries = validation.with_validation_summary(games, current_year).select(
        "app_id", "summary.*"
    )
    writes = replace(
        validation_issues=validation.apply_all_rules(games, current_year),
        validation_summaries=summaries,
    )
    return Warehouse(spark, output_dir).save(*writes)["validation_summaries"]


def repair_and_quarantine_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    current_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Apply the validator's suggested repairs, revalidate, and quarantine the records that still fail.

    Writes ``clean_games``, ``quarantined_games``, their ``quarantine_issues``, and the ``game_repairs`` change log.
    """
    games = read_games(spark, data_dir)
    repaired = materialize_as_table(repair.repair_games(games, current_year))
    quarantined = repaired.filter("quarantined").select(*games.columns)
    writes = replace(
        clean_games=repaired.filter("NOT quarantined").select(*games.columns),
        quarantined_games=quarantined,
        quarantine_issues=validation.apply_all_rules(quarantined, current_year).filter(
            F.col("rule") != "schema_valid"
        ),
        game_repairs=repair.build_change_log(repaired),
    )
    Warehouse(spark, output_dir).save(*writes)
    audit_columns = ("repaired_fields", "score_before", "score_after", "quarantined")
    return repaired.select("app_id", *repair.REPAIRED_FIELDS, *audit_columns)


def validation_advice(
    spark: SparkSession, data_dir: str, current_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the records that need repair, with their critical messages and recommended fixes."""
    return validation.build_repair_advice(
        validation.apply_all_rules(read_games(spark, data_dir), current_year)
    )


def validation_rule_counts(
    spark: SparkSession, data_dir: str, current_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count the apps flagged by each validation rule to help prioritise data cleaning."""
    return validation.count_apps_by_rule(
        validation.apply_all_rules(read_games(spark, data_dir), current_year)
    )


def validate_game_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each app against the record schema, and normalise its name, type and company lists."""
    return validation.validate_game_schema(read_games(spark, data_dir))


def game_consistency_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's completeness and consistency issues, with their severity."""
    return validation.game_consistency_issues(read_games(spark, data_dir))


def game_plausibility_issues(
    spark: SparkSession, data_dir: str, current_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each app's business-rule findings and anomalies, with severity and suggested corrections."""
    return validation.game_plausibility_issues(
        read_games(spark, data_dir), current_year
    )


def validate_detail_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the required fields, names, types, prices and dates of detail payloads before loading."""
    return responses.find_detail_issues(filter_valid(read_details(spark, data_dir)))
