"""URL filters: allow and block rules on hosts and paths, matched by hashed URL expressions.

Every distinct host and path is expanded into its host suffixes (whole labels) and path prefixes (up
to a slash). Expressions and rules are joined on a short prefix of their SHA-256, then the full digests
are compared, and the longest rule that fits decides. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize

ALLOW, BLOCK = "allow", "block"


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first ``://`` up to ``/``, ``?`` or ``#``, and then up to ``?`` or ``#``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return _lower(F.coalesce(host, F.lit(""))), F.coalesce(path, F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), folder).cast("binary"), 256)


def judge(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """The ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (any columns, ``url`` among them).

    ``rules`` has ``host``, ``path`` (starting with a slash) and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule wins; of equally long ones
    a blocking rule, then the first in text order. Without a rule the verdict is ``default`` and ``rule`` is null. A
    missing URL, or one without ``://``, has an empty host and path. New columns replace those of their names.
    """
    rules = rules.select(_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    rules = rules.filter("rule_host != '' and rule_path like '/%' and rule_verdict is not null").distinct()
    # A rule is found under the folder that its path lies in; the rest of the path is compared below.
    folder = F.regexp_extract("rule_path", r"(?s)^.*/", 0)
    rules = rules.withColumns({"rule_digest": _digest(F.col("rule_host"), folder), "labels": F.size(F.split("rule_host", r"\.")), "folders": F.size(F.split("rule_path", "/")) - 1})
    # Deeper expressions than any rule cannot match, so that very long URLs stay cheap.
    deepest = rules.agg(F.coalesce(F.max("labels"), F.lit(0)).alias("labels"), F.coalesce(F.max("folders"), F.lit(0)).alias("folders"))

    host, path = url_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    seen = pages.select("host", "path").filter("host != '' and path like '/%'").distinct()
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    seen = seen.withColumns({"labels": labels, "parts": parts, "n_labels": F.least(F.size(labels), deepest.select("labels").scalar()), "n_parts": F.least(F.size(parts) - 1, deepest.select("folders").scalar())})
    some = seen.filter("n_labels > 0 and n_parts > 0")
    suffixes = F.transform(F.sequence(F.lit(1), "n_labels"), lambda n: F.array_join(F.slice("labels", -n, n), "."))
    folders = F.transform(F.sequence(F.lit(1), "n_parts"), lambda n: F.concat(F.array_join(F.slice("parts", 1, n), "/"), F.lit("/")))
    spread = some.select("host", "path", F.explode(suffixes).alias("suffix"), folders.alias("all")).select("host", "path", "suffix", F.explode("all").alias("folder"))
    spread = spread.withColumn("digest", _digest(F.col("suffix"), F.col("folder")))

    short = lambda digest: F.substring(digest, 1, 8)
    hits = spread.withColumn("short", short("digest")).join(rules.withColumn("short", short("rule_digest")), "short")
    hits = hits.filter((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    text = F.concat("rule_host", "rule_path")
    order = F.struct(-F.length(text), F.col("rule_verdict") != BLOCK, text.alias("text"))
    best = hits.groupBy("host", "path").agg(F.min(F.struct(order.alias("order"), text.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    best = best.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    # The table of verdicts grows with the pages, so it is not broadcast. Written first, it lets Spark split frequent URLs.
    best = materialize(best, "url-verdicts").hint("merge")
    pages = pages.drop("rule", "verdict")
    # Pages that no rule can fit share few keys (most have no host at all), so they stay out of the join.
    fits = "host != '' and path like '/%'"
    judged = pages.filter(fits).join(best, ["host", "path"], "left")
    judged = judged.unionByName(pages.filter(f"not ({fits})").withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}))
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
