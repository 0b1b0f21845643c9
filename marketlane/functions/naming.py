"""Names derived from tickers and author names: slugs, file names, search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_pair(ticker: Column | str) -> Column:
    """Currency pairs are written ``C:`` plus the two currency codes."""
    return _col(ticker).startswith("C:")


def ticker_slug(ticker: Column | str) -> Column:
    """Lower-case slug of a ticker for file names.

    A pair drops ``C:``, is lower-cased and cut from the left into pieces of
    ``floor(length / 2)`` characters joined by ``_`` (``abcdef`` gives
    ``abc_def``, ``abcde`` gives ``ab_cd_e``); other tickers are only
    lower-cased. A one-character pair code is kept whole.
    """
    t = _col(ticker)
    code = F.lower(F.substring(t, 3, 1 << 20))
    n = F.length(code)
    p = F.floor(n / 2).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.ceil(n / p).cast("int") - 1),
                         lambda i: code.substr(i * p + 1, p))
    pair_slug = F.when(p > 0, F.concat_ws("_", pieces)).otherwise(code)
    return F.when(is_pair(t), pair_slug).otherwise(F.lower(t))


def raw_file_name(ticker: Column | str, multiplier: Column | str, timespan: Column | str) -> Column:
    """``{slug}_forex_{multiplier}{timespan}.csv`` for pairs, ``_stocks_`` for shares."""
    kind = F.when(is_pair(ticker), F.lit("forex")).otherwise(F.lit("stocks"))
    return F.concat(ticker_slug(ticker), F.lit("_"), kind, F.lit("_"),
                    _col(multiplier).cast("string"), _col(timespan), F.lit(".csv"))


def legacy_search_term(name: Column | str) -> Column:
    """Every space replaced by ``%``, one for one, as the catalog search was sent."""
    return F.replace(_col(name), F.lit(" "), F.lit("%"))


def url_query_term(name: Column | str) -> Column:
    """Percent-encoding of UTF-8 text for a query string.

    Letters, digits and ``- _ . ~`` stay; a space becomes ``%20``; every other
    byte becomes ``%`` and two upper-case hex digits.
    """
    enc = F.url_encode(_col(name))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))
