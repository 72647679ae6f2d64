"""Traffic channel of a click, decided from its referrer.

Rules are applied in order and the first that holds wins; all are
case-sensitive substring or equality tests on the referrer as logged:

1. the referrer contains the site's own host: ``internal``;
2. the referrer is ``.``: ``direct``;
3. the referrer contains ``facebook``: ``facebook``;
4. anything else, a missing referrer included: ``external``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four channels, in the order of the per-channel columns of the reports.
CHANNELS = ("direct", "internal", "facebook", "external")

DIRECT_MARKER = "."
FACEBOOK_MARKER = "facebook"


def channel(referrer: Column | str, site: str) -> Column:
    """Channel name of a referrer for the site whose host is ``site``."""
    if not site:
        raise ValueError("site must be a non-empty host name")
    ref = F.col(referrer) if isinstance(referrer, str) else referrer
    return (F.when(ref.contains(site), F.lit("internal"))
            .when(ref == F.lit(DIRECT_MARKER), F.lit("direct"))
            .when(ref.contains(FACEBOOK_MARKER), F.lit("facebook"))
            .otherwise(F.lit("external")))


def channel_code(referrer: Column | str, site: str) -> Column:
    """The channel as a small integer, its position in ``CHANNELS`` (0 direct,
    1 internal, 2 facebook, 3 external), by the same rules as ``channel``.

    Cheaper to carry through a shuffle than the referrer text.
    """
    if not site:
        raise ValueError("site must be a non-empty host name")
    ref = F.col(referrer) if isinstance(referrer, str) else referrer
    code = {name: F.lit(i).cast("tinyint") for i, name in enumerate(CHANNELS)}
    return (F.when(ref.contains(site), code["internal"])
            .when(ref == F.lit(DIRECT_MARKER), code["direct"])
            .when(ref.contains(FACEBOOK_MARKER), code["facebook"])
            .otherwise(code["external"]))


def code_flags(code: Column | str) -> dict[str, Column]:
    """``is_<channel>`` 0/1 int flags from a channel code."""
    c = F.col(code) if isinstance(code, str) else code
    return {f"is_{name}": (c == F.lit(i)).cast("int") for i, name in enumerate(CHANNELS)}


def channel_flags(channel_col: Column | str) -> dict[str, Column]:
    """``is_direct``, ``is_internal``, ``is_facebook``, ``is_external`` as 0/1 ints."""
    ch = F.col(channel_col) if isinstance(channel_col, str) else channel_col
    return {f"is_{name}": (ch == F.lit(name)).cast("int") for name in CHANNELS}


def channel_from_flags() -> Column:
    """Channel name of an enriched row, read back from its 0/1 flag columns."""
    return (F.when(F.col("is_direct") == 1, F.lit("direct"))
            .when(F.col("is_internal") == 1, F.lit("internal"))
            .when(F.col("is_facebook") == 1, F.lit("facebook"))
            .otherwise(F.lit("external")))


def referrer_host(referrer: Column | str) -> Column:
    """Lower-cased host of a referrer: scheme, path, query and port removed.

    ``.`` (direct) stays ``.``; NULL stays NULL.
    """
    ref = F.col(referrer) if isinstance(referrer, str) else referrer
    no_scheme = F.regexp_replace(F.lower(ref), r"^[a-z][a-z0-9+.\-]*://", "")
    return F.regexp_extract(no_scheme, r"^[^/?#:]*", 0)
