"""Hosts of feed addresses, parsed in the JVM with the rules of urllib.parse.

A URL without '://' is read as starting with its host. The network location is
the text after the scheme's '//' up to '/', '?' or '#'; user info (through the
last '@') and the port are removed, IPv6 brackets dropped and the host
lower-cased. An opening '[' with no closing bracket makes the URL invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NETLOC = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
_IPV4 = r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$"
_IPV6 = r"^[0-9a-f]*:[0-9a-f:.]*(%.*)?$"


def netloc(url: Column) -> Column:
    prefixed = F.when(url.contains("://"), url).otherwise(F.concat(F.lit("//"), url))
    return F.regexp_extract(prefixed, _NETLOC, 1)


def url_is_invalid(url: Column) -> Column:
    """True when a '[' of the host part has no ']' after it."""
    return F.coalesce(netloc(url).rlike(r"\[[^\]]*$"), F.lit(False))


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL; '' when it has none, NULL for NULL."""
    hostinfo = F.regexp_extract(netloc(url), r"([^@]*)$", 1)
    bracketed = F.regexp_extract(hostinfo, r"\[([^\]]*)\]", 1)
    plain = F.regexp_extract(hostinfo, r"^([^:]*)", 1)
    host = F.when(hostinfo.contains("["), bracketed).otherwise(plain)
    return F.when(url.isNotNull(), F.lower(host))


def is_ip_literal(host: Column) -> Column:
    return host.rlike(_IPV4) | host.rlike(_IPV6)
