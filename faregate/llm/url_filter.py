"""URL allowlists and blocklists, implemented as sort-merge range joins in native Spark expressions.

Reversing a host's labels makes it a prefix of all its subdomains: `org.example.` is a prefix of
`org.example.blog.`. One prefix join matches the distinct hosts to rule hosts, and a second matches
rule paths within those hosts. The rules are a DataFrame, so there is no limit on their number.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
)

from faregate.llm.corpus import text_or_empty
from faregate.llm.prefix_join import join_on_prefix
from faregate.operators.groups import prepare_for_skew_join
from faregate.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host STRING, path STRING, verdict STRING"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` for each `url`, replacing columns of those names.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The
    path runs from there to the next `?` or `#`. Both are empty for a null URL or one without `://`.

    `rules` must follow `RULE_SCHEMA`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest matching rule takes precedence, with ties broken by the
    longer host. A rule listed with both verdicts blocks. Rules without a host or a valid verdict
    are ignored, and a null path is treated as empty. If no rule matches, `rule` is null and the
    verdict is `default`.
    """
    url = text_or_empty("url")
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    host_paths = materialize(parsed.select("host", "path").distinct())
    matches = _find_matching_rules(host_paths, _normalize_rules(rules))
    best_rule = F.max(struct(length("rule"), "host_length", "rule", "verdict")).alias(
        "best"
    )
    best_matches = matches.groupBy("host", "path").agg(best_rule)
    verdicts = prepare_for_skew_join(
        best_matches.select("host", "path", "best.rule", "best.verdict")
    )
    joined = parsed.join(verdicts, ["host", "path"], "left")
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    grouped = valid_rules.groupBy(
        _ascii_lower("host").alias("host"), text_or_empty("path").alias("path")
    )
    is_blocked = bool_or(col("verdict") == BLOCK)
    return materialize(
        grouped.agg(when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"))
    )


def _find_matching_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each `host` and `path` to the `rule`, `host_length` and `verdict` of all matching rules."""
    host_key = concat(array_join(reverse(split("host", r"\.")), "."), lit("."))
    domains = join_on_prefix(
        host_paths.select("host").distinct().withColumn("key", host_key),
        rules.select(host_key.alias("prefix"), host_key.alias("domain")).distinct(),
    )
    # Hosts never contain "?", so this separator prevents prefix matches across domains.
    path_key = concat("domain", lit("?"), "path")
    return join_on_prefix(
        host_paths.join(materialize(domains), "host").select(
            "host", "path", path_key.alias("key")
        ),
        rules.withColumn("domain", host_key).select(
            path_key.alias("prefix"),
            concat("host", "path").alias("rule"),
            length("host").alias("host_length"),
            "verdict",
        ),
    )


def _ascii_lower(host: str | Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
