"""Column expressions that extract the host, path, registered domain and public suffix of a URL."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, translate, when

from tillflow.llm.documents import text_or_empty

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Common second-level labels under country-code TLDs, as in co.uk.
COUNTRY_CATEGORIES = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")


def url_host(url: Column | str = "url") -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only; empty if absent."""
    host = regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str = "url") -> Column:
    """Extract the path, excluding the query string and fragment; empty if absent."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def domain_and_suffix(
    host: Column, public_suffixes: Sequence[str] = ()
) -> tuple[Column, Column]:
    """Return the registered domain and public suffix of a host, ignoring any userinfo, port or trailing dot.

    The suffix is the longest match among the TLD, a country-code second-level domain and ``public_suffixes``.
    An IP address is treated as its own domain, with an empty suffix.
    """
    hostname = regexp_replace(host, r"^.*@|\.?(?::\d*)?$", "")
    suffixes = "|".join(
        [
            *map(re.escape, public_suffixes),
            rf"(?:{'|'.join(COUNTRY_CATEGORIES)})\.[a-z]{{2}}",
            "[^.]*",
        ]
    )
    is_ip_address = hostname.rlike(r"^(?:[\d.]+|\[.*\])$")
    domain = regexp_extract(hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffixes}))$", 1)
    suffix = regexp_extract(hostname, rf"(?:^|\.)({suffixes})$", 1)
    return when(is_ip_address, hostname).otherwise(domain), when(
        is_ip_address, ""
    ).otherwise(suffix)
