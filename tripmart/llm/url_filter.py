"""Allow and block rules over hosts and paths of URLs.

A URL is expanded into every (host suffix, path prefix) expression under
which a rule could list it. Rules and expressions meet in an equi-join on a
short hash prefix; the full digest and the rule's whole path then confirm the
match, and the longest confirmed rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = "action string, host string, path string"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))


def host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with ``host`` and ``path``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path from there to ``?``, ``#`` or the end.
    A null URL, or one without ``://``, has an empty host and path.
    """
    rest = F.coalesce(_after_scheme(F.col("url")), F.lit(""))
    raw_host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    ascii_lower = F.translate(raw_host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select(
        "page_id",
        ascii_lower.alias("host"),
        F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1).alias("path"),
    )


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _folder(path: Column) -> Column:
    """The path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)\A(.*/)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of ``rules`` (action, host, path) for every row of ``pages`` (page_id, url).

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path. The longest rule (host and path together) wins, then the one
    with the longer host, then ``block``. A URL is expanded only as far as the rules
    reach, so its own length hardly matters. Pages without a fitting rule get
    ``default`` and a null ``rule``. Repeated pages keep a row each; other
    columns of ``pages`` are not carried. Returns page_id, host, path, rule,
    verdict.
    """
    parts = host_and_path(pages.select("page_id", "url"))
    places = parts.select("host", "path").where("host <> ''").distinct()
    # No rule has more labels or folders than these, so longer expressions can't match.
    most_labels, most_folders = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\.", -1))), F.lit(1)),
        F.coalesce(F.max(F.size(F.split("path", "/", -1)) - 1), F.lit(0)),
    ).first()
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - max(most_labels, 1) + 1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    # A path has one folder prefix per slash, and the empty one for rules without a path.
    pieces = F.split("path", "/", max(most_folders, 0) + 1)
    folders = F.transform(
        F.sequence(F.lit(0), F.size(pieces) - 1),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(pieces, 1, i), "/"), F.lit("/"))),
    )
    expressions = (
        places.withColumn("suffix", F.explode(suffixes))
        .withColumn("folder", F.explode(folders))
        .withColumn("digest", _digest(F.col("suffix"), F.col("folder")))
        .withColumn("prefix", F.substring("digest", 1, 8))
    )
    listed = (
        rules.select("action", F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"))
        .where("action IS NOT NULL AND rule_host IS NOT NULL")
        .withColumn("rule_digest", _digest(F.col("rule_host"), _folder(F.col("rule_path"))))
        .withColumn("prefix", F.substring("rule_digest", 1, 8))
    )
    rule = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("h"), F.col("action"), rule.alias("rule"))
    decided = (
        expressions.join(listed, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max(order).alias("best"))
    )
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
