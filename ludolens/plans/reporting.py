"""Write a report's sections, findings and run record in a single commit."""

import logging
import uuid
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import alias_columns
from ludolens.operators.core.reshape import single_row_dataframe
from ludolens.session import run_concurrently
from ludolens.sources.warehouse import Warehouse, Write, append

log = logging.getLogger(__name__)

RUNS_TABLE = "report_runs"

Sections = Mapping[str, Callable[[DataFrame], DataFrame]]


class ReportError(RuntimeError):
    """Raised when a report is not published because one or more sections failed."""

    def __init__(self, report: str, failures: Mapping[str, Exception]):
        super().__init__(
            f"The sections {', '.join(failures)} of the report {report} failed."
        )
        self.failures = failures


def write_report(
    warehouse: Warehouse,
    report: str,
    df: DataFrame,
    sections: Sections,
    build_findings: Callable[..., DataFrame],
) -> DataFrame:
    """Compute each section from ``df``, write it to ``<report>_<section>``, and return ``<report>_findings``.

    ``build_findings`` receives the written sections as keyword arguments and returns the findings. All sections
    are attempted concurrently. If any fails, the last complete report stays in place, the run is recorded as
    failed, and ``ReportError`` is raised.
    """
    try:
        with warehouse.commit() as commit:

            def try_write_section(name: str) -> DataFrame | Exception:
                try:
                    return commit.put(f"{report}_{name}", sections[name](df))
                except (PySparkException, Py4JJavaError) as error:
                    log.exception(
                        "The section %s of the report %s failed.", name, report
                    )
                    return error

            results = dict(
                zip(
                    sections,
                    run_concurrently(warehouse.spark, try_write_section, sections),
                    strict=True,
                )
            )
            if failures := {
                name: error
                for name, error in results.items()
                if isinstance(error, Exception)
            }:
                raise ReportError(report, failures) from next(iter(failures.values()))
            findings = Write(f"{report}_findings", build_findings(**results))
            return commit.write(
                findings, _build_run_record(warehouse, report, failed_sections=0)
            )[findings.table]
    except ReportError as error:
        warehouse.save(_build_run_record(warehouse, report, len(error.failures)))
        raise


def _build_run_record(warehouse: Warehouse, report: str, failed_sections: int) -> Write:
    columns = alias_columns(
        report_id=F.lit(f"{report}-{uuid.uuid4().hex}"),
        report=F.lit(report),
        generated_at=F.current_timestamp(),
        status=F.lit("failed" if failed_sections else "completed"),
        failed_sections=F.lit(failed_sections),
    )
    return append(RUNS_TABLE, single_row_dataframe(warehouse.spark).select(*columns))
