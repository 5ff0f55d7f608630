"""URL allowlists and blocklists, matched with equi-joins on hashes using only built-in Spark functions.

Each URL is expanded into the expressions that a rule could match: a host suffix followed by a path prefix.
Expressions are joined to rules on the first four bytes of their SHA-256, then verified against the full digest.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.llm.rows import with_passthrough_columns, restore_columns
from caskline.llm.storage import stored
from caskline.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path). Prefer reading long lists from files."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.sql("SELECT 1").select(
        F.inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and the ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be of any size. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule wins; ties go to block rules, then
    to the longer host. Hosts are compared after ASCII lowercasing and include any port or username.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes URLs that are null or lack
    ``://``, which get an empty host and path. Rules without a host or a known verdict are ignored, and a null path
    matches every path. Each input row is returned once, including duplicates, and empty input gives empty output.
    Other columns are preserved unless an output column overwrites them.
    """
    rules = stored(_hash_rules(rules, prefix_bytes), "url-rules")
    parsed = with_passthrough_columns(
        pages, host=_lower_ascii(_extract_url_part(1)), path=_extract_url_part(2)
    )
    expressions = _expand_url_expressions(
        parsed.select("host", "path").distinct(), rules, prefix_bytes
    )
    candidates = join_lookup(
        expressions, rules.drop("shape"), "prefix", "inner", spread_by="location"
    )
    best_matches = (
        candidates.filter("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max("standing").alias("winner"))
    )
    return restore_columns(
        parsed.join(stored(best_matches, "url-verdicts"), ["host", "path"], "left"),
        pages,
        host="host",
        path="path",
        rule="winner.rule",
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    digest = _digest(host, path)
    priority = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            F.substring(digest, 1, prefix_bytes).alias("prefix"),
            digest.alias("rule_digest"),
            F.struct(
                _label_count(host).alias("labels"), F.length(path).alias("characters")
            ).alias("shape"),
            priority.alias("standing"),
        )
        .distinct()
    )


def _expand_url_expressions(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Expand each URL into hashed expressions, one per applicable (label count, path length) shape in ``rules``.

    This caps the rows generated for very long URLs. The number of shapes is bounded by the length of the longest
    rule, not by the number of rules.
    """
    host, path = F.col("host"), F.col("path")
    shapes = rules.agg(F.collect_set("shape")).scalar()
    digest = _digest(
        F.expr("substring_index(host, '.', -labels)"), F.left(path, F.col("characters"))
    )
    return (
        urls.withColumn("shapes", shapes)
        .select(host, path, F.inline("shapes"))
        .filter(
            (F.col("labels") <= _label_count(host))
            & (F.col("characters") <= F.length(path))
        )
        .select(
            host, path, F.xxhash64(host, path).alias("location"), digest.alias("digest")
        )
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _label_count(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _digest(host: Column, path: Column) -> Column:
    # A URL host never contains "#", so it is an unambiguous delimiter.
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))
