"""Judge URLs by host and path rules through an equi-join on short digests.

A URL is expanded into every combination of a suffix of its host (whole
labels) and a leading part of its path (whole folders). A rule is filed under
its own host and folder. Both sides join on the first eight hex digits of the
expression's SHA-256; the full digest then confirms the match, and the URL's
path must begin with all of the rule's path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))


def _folders(path: Column, n: Column) -> Column:
    """The path's first ``n`` folders with their closing slash; empty for 0."""
    return F.when(n == 0, F.lit("")).otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/")))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.translate(path, "/", ""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``; columns of those names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains if the URL's path begins with the
    rule's. The longest rule wins, then the longer host, then ``block``. Rules
    with a null host, path or verdict are void. A URL that no rule fits, or
    that is null or has no ``://``, gets the default verdict and a null rule.
    Every input row gives one output row.
    """
    rules = rules.select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("ruled")
    ).dropna()
    keyed = rules.select(
        "*",
        F.sha2(F.concat_ws("\n", "rule_host", _folders(F.col("rule_path"), _slashes(F.col("rule_path")))), 256).alias("digest"),
    ).withColumn("short", F.left("digest", F.lit(SHORT_DIGITS)))
    # Expressions deeper than any rule can match nothing.
    labels, folders = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(_slashes(F.col("rule_path")))
    ).first() or (0, 0)

    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(F.struct(*own).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    places = pages.select("host", "path").distinct()
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(labels or 1))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    depths = F.sequence(F.lit(0), F.least(_slashes(F.col("path")), F.lit(folders or 0)))
    expanded = (
        places.withColumn("suffix", F.explode(suffixes))
        .withColumn("depth", F.explode(depths))
        .withColumn("own", F.sha2(F.concat_ws("\n", "suffix", _folders(F.col("path"), F.col("depth"))), 256))
        .select("host", "path", "own", F.left("own", F.lit(SHORT_DIGITS)).alias("short"))
    )
    fits = (F.col("own") == F.col("digest")) & F.startswith("path", "rule_path")
    best = F.max(
        F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("length"),
            F.length("rule_host").alias("host_length"),
            F.col("ruled"),
            F.concat("rule_host", "rule_path").alias("rule"),
        )
    )
    verdicts = expanded.join(keyed, "short").where(fits).groupBy("host", "path").agg(best.alias("best"))
    return pages.join(verdicts, ["host", "path"], "left").select(
        "page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.ruled", F.lit(default)).alias("verdict")
    )
