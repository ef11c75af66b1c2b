"""Allow or block URLs using host and path rules.

With its labels reversed, a host is a prefix of all its subdomains: ``org.example.`` prefixes ``org.example.blog.``.
One prefix join finds the rule hosts matching each URL, and a second finds the longest matching path for each host.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, alias_columns, fill_null
from ludolens.llm.prefix_join import join_prefixes
from ludolens.operators.core.reshape import optional_struct
from ludolens.session import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, the URL's ``host`` and ``path``, the matching ``rule`` and the ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's. The longest rule wins; ties go to the longer host, then to block. If no rule matches,
    the verdict is ``default``. Rules without a host or a verdict are ignored, and a null path is treated as empty.

    The host is everything between ``://`` and the path, with ASCII letters lowercased. A URL that is null, empty or
    missing ``://`` has an empty host and path. Long URLs are not truncated, and rows with duplicate or null ids are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    rules = materialize(_normalize_rules(rules))
    host, path = (
        F.regexp_extract(fill_null("url", ""), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    page = optional_struct(
        number=F.monotonically_increasing_id(),
        page_id=F.col("page_id"),
        host=_ascii_lower(host),
        path=path,
    )
    # Materialize the pages so that the generated row ids stay stable, even if an executor is lost.
    urls = materialize(pages.select(page.alias("row")))

    rule_hosts = rules.select(
        *alias_columns(key=F.col("host_key"), value=F.col("host_key"))
    ).distinct()
    host_matches = join_prefixes(
        urls.withColumn("key", _host_key("row.host")), rule_hosts
    )
    host_matches = materialize(
        host_matches.select("row", F.explode_outer("matches").alias("host_key"))
    )
    probes = host_matches.filter(F.col("host_key").isNotNull()).withColumn(
        "key", _path_key("row.path")
    )
    path_matches = join_prefixes(
        probes, rules.select(_path_key("path").alias("key"), "value")
    )
    best_matches = path_matches.groupBy("row").agg(
        F.max(F.try_element_at("matches", F.lit(-1))).alias("best")
    )

    results = best_matches.unionByName(
        host_matches.filter(F.col("host_key").isNull()).select("row"),
        allowMissingColumns=True,
    )
    verdict = fill_null("best.verdict", default).alias("verdict")
    return results.select("row.page_id", "row.host", "row.path", "best.rule", verdict)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``host_key`` and ``path``, adding a ``value`` that sorts the highest-priority rule last."""
    normalized_rules = rules.select(
        *alias_columns(host=_ascii_lower("host"), path=fill_null("path", "")), "verdict"
    )
    complete_rules = normalized_rules.filter(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    )
    invalid_verdict_error = F.raise_error(
        F.concat(F.lit(f"A verdict must be {ALLOW} or {BLOCK}, not "), "verdict")
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        invalid_verdict_error
    )
    distinct_rules = complete_rules.groupBy("host", "path").agg(
        F.max(verdict).alias("verdict")
    )
    rule = F.concat("host", "path")
    value = optional_struct(
        length=F.length(rule),
        host_length=F.length("host"),
        rule=rule,
        verdict=F.col("verdict"),
    )
    return distinct_rules.select(
        *alias_columns(host_key=_host_key("host"), value=value), "path"
    )


def _ascii_lower(host: ColumnOrName) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: ColumnOrName) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(path: ColumnOrName) -> Column:
    # Hosts cannot contain a slash, so a path key for one host is never a prefix of a path key for another.
    return F.concat("host_key", F.lit("/"), path)
