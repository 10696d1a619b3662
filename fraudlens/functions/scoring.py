"""Rule points used to grade a transaction's fraud likelihood.

likelihood: channel 'Online' 5; otherwise amount over 2,000 gives 4; otherwise
channel 'Mobile' or 'Phone' 3; otherwise 1. Matches are exact and case-sensitive,
so a NULL or misspelt channel falls through.
geo: 2 when the transaction's country is known and not the home country, else 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_COUNTRY = "USA"


def likelihood_points(channel: str = "channel", amount: str = "amount") -> Column:
    c, a = F.col(channel), F.col(amount)
    return (F.when(c == "Online", 5).when(a > 2000, 4).when(c.isin("Mobile", "Phone"), 3)
            .otherwise(1)).cast("int")


def geo_points(country: str = "location_country", home: str = HOME_COUNTRY) -> Column:
    c = F.col(country)
    return F.when(c.isNotNull() & (c != home), 2).otherwise(0).cast("int")


LIKELIHOOD_SQL = ("(CASE WHEN channel = 'Online' THEN 5 WHEN amount > 2000 THEN 4 "
                  "WHEN channel IN ('Mobile', 'Phone') THEN 3 ELSE 1 END)")
GEO_SQL = "(CASE WHEN location_country IS NOT NULL AND location_country <> 'USA' THEN 2 ELSE 0 END)"
