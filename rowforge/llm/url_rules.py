"""URL filter: rules indexed by their rarest literal token.

Every rule names literal tokens that any URL it fits must contain. The rule is filed under
the one of them that is rarest among the URLs at hand, so a URL's own tokens fetch the few
rules that could fit, and only those run their regular expression. All of it is DataFrame
work: two scans of the URL column, and a shuffle of the URLs that some rule fits.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.llm.common import with_results

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The rule table is configuration and is copied to every task; more rules than this are refused.
MOST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose ``host + path`` matches ``pattern``.

    ``tokens`` are lower-case runs of a-z and 0-9 that stand between other characters in
    every match; a rule without any is tried on every URL. Rules with a ``label`` win over
    those without, then longer labels over shorter ones, then allow over block.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    label: str | None = None


def path_rule(verdict: str, target: str) -> UrlRule:
    """The rule for a host, its subdomains and a path prefix, such as ``example.net/en/``."""
    host, slash, path = target.partition("/")
    whole = path.translate(str.maketrans(UPPER, LOWER))
    whole = whole[: len(whole) - len(re.search(r"[a-z0-9]*\Z", whole)[0])]
    tokens = tuple(t for t in re.split(r"[^a-z0-9]+", f"{host.lower()}/{whole}") if t)
    return UrlRule(rf"\A(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", tokens, verdict, target)


def host_word_rule(*words: str) -> UrlRule:
    """Block hosts that hold ``words`` next to one another, with at most a hyphen or dot between."""
    joined = "[-.]".join(map(re.escape, words))
    return UrlRule(rf"\A(?:[^/]*[-.])?{joined}(?:[-.:/]|\z)", words, "block")


# Host names of spam trades: gambling, unlicensed medicine, loans, adult content, link farms.
SPAM_HOSTS = [
    ("casino",), ("poker",), ("betting",), ("free", "bets"), ("jackpot",), ("cheap", "pills"), ("viagra",),
    ("cialis",), ("payday", "loans"), ("fast", "cash"), ("porn",), ("xxx",), ("escorts",), ("spam", "farm"),
    ("link", "farm"), ("replica", "watches"), ("warez",),
]


def spam_host_rules() -> list[UrlRule]:
    return [host_word_rule(*words) for words in SPAM_HOSTS]


def _tokens(address: Column) -> Column:
    """The distinct tokens of an address, and the empty one, under which rules without tokens are filed."""
    return F.array_distinct(F.concat(F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+"), F.array(F.lit(""))))


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule], url_column: str = "url") -> DataFrame:
    """Every row of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The host is what stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; the path follows up to ``?``, ``#`` or the end. Both are empty for
    a null URL and one without ``://``. ``rule`` is the winning rule's label, null if it has
    none or no rule fits; a URL that no rule fits is allowed. Repeated rows stay, other
    columns pass through, and a column named as a result is replaced.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be copied to every task")
    url = F.coalesce(F.col(url_column), F.lit(""))
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    located = urls.select(
        F.struct("*").alias("row"),
        F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
    )
    addresses = located.select(F.concat("host", "path").alias("address"))
    found = addresses.select("address", F.explode(_tokens(F.col("address"))).alias("token"))

    spark = urls.sparkSession
    table = spark.createDataFrame(
        [(n, r.pattern, list(r.tokens) or [""], r.verdict, r.label) for n, r in enumerate(rules)],
        "rule_id int, pattern string, tokens array<string>, verdict string, label string",
    )
    options = table.select("rule_id", F.explode("tokens").alias("token"))
    counts = found.join(F.broadcast(options.select("token").distinct()), "token").groupBy("token").count()
    rarest = (
        options.join(counts, "token", "left")
        .groupBy("rule_id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token"))["token"].alias("token"))
    )
    index = table.drop("tokens").join(F.broadcast(rarest), "rule_id")

    rank = F.struct(
        F.coalesce(F.length("label"), F.lit(-1)).alias("length"), "verdict_rank", "label", "verdict"
    )
    hits = (
        found.join(F.broadcast(index), "token")
        .where(F.expr("address rlike pattern"))
        .withColumn("verdict_rank", (F.col("verdict") == "allow").cast("int"))
        .groupBy("address")
        .agg(F.max(rank).alias("best"))
    )
    # The second key, always 0, makes the join deal out both sides anew; only then are the many rows
    # of one address, such as those without a URL, split over several tasks.
    judged = located.withColumn("address", F.concat("host", "path")).withColumn("zero", F.pmod(F.length("address"), F.lit(1)))
    judged = judged.join(hits.withColumn("zero", F.pmod(F.length("address"), F.lit(1))), ["address", "zero"], "left")
    return with_results(
        judged,
        "row",
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("best.label"),
            "verdict": F.coalesce(F.col("best.verdict"), F.lit("allow")),
        },
    )
