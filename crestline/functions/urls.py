"""Column expressions for parsing and classifying request URLs. URLs are not percent-decoded."""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions of the static assets that a browser loads with a page.
ASSET_ENDINGS = (".css", ".js", ".png", ".ico", ".txt", ".jpg")


def is_asset(url: Column, suffixes: Sequence[str] = ASSET_ENDINGS) -> Column:
    """Check whether the full URL ends with a given suffix and is longer than it. Case-sensitive."""
    matches = (url.endswith(suffix) & (url != suffix) for suffix in suffixes)
    return reduce(operator.or_, matches, F.lit(False))


def normalized_path(url: Column) -> Column:
    """Strip the query string, fragment and trailing slashes, and lowercase ASCII letters."""
    path = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    lowercase_path = F.translate(path, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(
        F.nullif(F.rtrim(lowercase_path, F.lit("/")), F.lit("")), F.lit("/")
    )


def site_section(url: Column) -> Column:
    """Return the first path segment, which is empty for the root and URLs with no leading slash."""
    return F.regexp_extract(url, r"\A/([^/?#]*)", 1)
