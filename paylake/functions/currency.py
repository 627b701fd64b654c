"""Settlement currency of the seven supported countries."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Supported merchant countries and the currency each settles in.
COUNTRY_CURRENCY = {
    "United States": "USD",
    "United Kingdom": "GBP",
    "Germany": "EUR",
    "India": "INR",
    "Australia": "AUD",
    "Singapore": "SGD",
    "Japan": "JPY",
}


def currency_of(country) -> Column:
    """Currency for a country column, matched exactly; NULL for any other value."""
    country = country if isinstance(country, Column) else F.col(country)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(COUNTRY_CURRENCY.items())])
    return F.try_element_at(lookup, country)


def currency_for(country: str) -> str | None:
    """Currency of a literal country name, or None."""
    return COUNTRY_CURRENCY.get(country)
