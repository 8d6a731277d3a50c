"""URL filters: rules are found through their rarest word, and only those found run their pattern.

A rule such as ``example.net/en/`` names a host and the start of a path. It fits the host itself and
every subdomain. Reading all rules for each URL would cost rules times URLs; instead each rule is
filed under the one of its words that the fewest URLs contain, and a URL looks up its own words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.tables import with_results

# Rules are sent to every task, so their number is bounded; a larger set must be split by the caller.
MAX_RULES = 1_000_000

TOKEN = re.compile(r"[A-Za-z0-9]+")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host (A-Z in lower case) after the first ``://``, and the path up to ``?`` or ``#``."""
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def rule_words(rule: str) -> set[str]:
    """The words that every URL fitting the rule contains whole.

    The path is open to the right, so a word at the very end of the rule may go on in the URL.
    """
    return {m[0] for m in TOKEN.finditer(rule) if m.end() < len(rule)}


def rule_pattern(rule: str) -> re.Pattern:
    """Matches host and path joined by a line feed, which no host of a rule contains."""
    host, slash, path = rule.partition("/")
    return re.compile(rf"(?:[^\n]*\.)?{re.escape(host)}\n{re.escape(slash + path)}")


def word_counts(spark: SparkSession, urls: DataFrame, words: set[str]) -> dict[str, int]:
    """How many URLs contain each of ``words``; one row per word reaches the caller."""
    found = F.array_distinct(F.regexp_extract_all(F.col("url"), F.lit(f"({TOKEN.pattern})"), F.lit(1)))
    known = F.array(*[F.lit(w) for w in sorted(words)])
    counted = urls.select(F.explode(F.array_intersect(found, known)).alias("word")).groupBy("word").count()
    return {row["word"]: row["count"] for row in counted.collect()}


def filter_urls(df: DataFrame, rules: Mapping[str, str], default: str = "allow", column: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``df``.

    ``rules`` maps ``host/path-start`` to a verdict. The longest fitting rule decides (of equally
    long ones the first by code point); without one, ``rule`` is null and the verdict is ``default``.
    A null URL, or one without ``://``, has an empty host and path and fits no rule. Columns of
    ``df`` with one of the four names are replaced.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every task")
    words = {rule: rule_words(rule) for rule in rules}
    spread = word_counts(df.sparkSession, df.select(F.col(column).alias("url")), set().union(*words.values())) if rules else {}
    index: dict[str | None, list[str]] = {}
    for rule, own in words.items():
        index.setdefault(min(own, key=lambda w: (spread.get(w, 0), w), default=None), []).append(rule)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = {rule: rule_pattern(rule) for rule in rules}

        def one(url: str | None) -> tuple[str, str, str | None, str]:
            host, path = host_and_path(url)
            near = {rule for word in {None, *TOKEN.findall(f"{host}/{path}")} for rule in index.get(word, ())}
            fits = [rule for rule in near if patterns[rule].match(f"{host}\n{path}")]
            best = min(fits, key=lambda rule: (-len(rule), rule), default=None)
            return host, path, best, rules[best] if best is not None else default

        for urls in batches:
            yield pd.DataFrame([one(url) for url in urls], columns=["host", "path", "rule", "verdict"])

    return with_results(df, judge(F.col(column)), ["host", "path", "rule", "verdict"])
