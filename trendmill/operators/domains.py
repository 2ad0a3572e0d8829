"""Publisher attribution: the registrable domain (eTLD+1) of a feed's address.

Suffix rules use the Public Suffix List notation: a plain rule (``co.uk``), a
wildcard matching any one label (``*.kawa``) and an exception (``!city.kawa``).
An exception wins; otherwise the longest matching rule; with no match the last
label is the suffix. The registrable domain is the suffix plus one more label,
and a host that is itself a suffix is returned whole.

The work runs on the distinct hosts of the feed table, which is small, and
joins the handful of rules by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.urls import is_ip_literal, url_host, url_is_invalid


def _rules(suffix_rules: DataFrame) -> DataFrame:
    rule = F.lower(F.trim(F.col("rule")))
    return (suffix_rules.select(rule.alias("rule"))
            .filter(F.col("rule") != "")
            .select(F.when(F.col("rule").startswith("!"), "exception")
                    .when(F.col("rule").startswith("*."), "wildcard")
                    .otherwise("plain").alias("kind"),
                    F.regexp_replace("rule", r"^!", "").alias("text"))
            .distinct())


def registrable_domains(hosts: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """For a column ``host`` of distinct host names, their eTLD+1 as ``domain``."""
    labels = F.split(F.col("host"), r"\.")
    cand = (hosts.select("host", labels.alias("labels"))
            .select("host", "labels",
                    F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("n"))
            .select("host", "labels", "n",
                    F.array_join(F.slice("labels", -F.col("n"), F.col("n")), ".").alias("suffix"),
                    F.when(F.col("n") >= 2, F.concat(
                        F.lit("*."),
                        F.array_join(F.slice("labels", -(F.col("n") - 1), F.col("n") - 1), ".")))
                    .alias("wild")))
    rules = _rules(suffix_rules)
    exact = cand.join(rules.filter(F.col("kind") != "wildcard"),
                      cand["suffix"] == rules["text"], "inner").select("host", "n", "kind")
    wild = cand.join(rules.filter(F.col("kind") == "wildcard"),
                     cand["wild"] == rules["text"], "inner").select("host", "n", "kind")
    matched = (exact.unionByName(wild).groupBy("host").agg(
        F.max(F.when(F.col("kind") == "exception", F.col("n") - 1)).alias("exc_len"),
        F.max(F.when(F.col("kind") != "exception", F.col("n"))).alias("rule_len")))
    ps_len = F.coalesce(F.col("exc_len"), F.col("rule_len"), F.lit(1))
    return (hosts.join(matched, "host", "left")
            .select("host", F.split(F.col("host"), r"\.").alias("labels"), ps_len.alias("ps_len"))
            .select("host", F.when(F.size("labels") > F.col("ps_len"),
                                   F.array_join(F.slice("labels", -(F.col("ps_len") + 1),
                                                        F.col("ps_len") + 1), "."))
                    .otherwise(F.col("host")).alias("domain")))


def root_domains(feeds: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Per feed: ``feed_id``, ``root_domain`` and whether its address is ``valid``.

    A non-empty pinned ``root_domain`` is used verbatim. A NULL or invalid address
    (an unclosed IPv6 bracket) gives NULL and ``valid`` false; no host gives '';
    ``localhost`` and IP literals are returned whole; other hosts get eTLD+1.
    """
    pinned = F.col("root_domain").isNotNull() & (F.col("root_domain") != "")
    base = feeds.select(F.col("id").alias("feed_id"), "url", "root_domain",
                        url_host(F.col("url")).alias("host"),
                        url_is_invalid(F.col("url")).alias("invalid"))
    needs_rules = (~pinned & F.col("url").isNotNull() & ~F.col("invalid")
                   & (F.col("host") != "") & (F.col("host") != "localhost")
                   & ~is_ip_literal(F.col("host")))
    hosts = base.filter(needs_rules).select("host").distinct()
    domains = registrable_domains(hosts, suffix_rules)
    joined = base.join(domains, "host", "left")
    valid = F.col("url").isNotNull() & ~F.col("invalid")
    domain = (F.when(pinned, F.col("root_domain"))
              .when(~valid, F.lit(None).cast("string"))
              .when(F.col("host") == "", F.lit(""))
              .when((F.col("host") == "localhost") | is_ip_literal(F.col("host")), F.col("host"))
              .otherwise(F.col("domain")))
    return joined.select("feed_id", domain.alias("root_domain"),
                         (pinned | valid).alias("valid"))
