"""Request URLs for the two fetchers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a request key may carry unencoded: ASCII letters, digits and - . _ ,
SAFE_CHAR = "^[A-Za-z0-9._,-]$"


def percent_encode(text: Column) -> Column:
    """Percent-encode every byte of the UTF-8 form except the safe characters.

    Works code point by code point: a safe character is kept, any other one
    becomes ``%XX`` for each of its UTF-8 bytes (upper-case hex).
    """
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    encoded = F.transform(chars, lambda c: F.when(c.rlike(SAFE_CHAR), c).otherwise(
        F.regexp_replace(F.hex(F.encode(c, "UTF-8")), "(..)", "%$1")))
    return F.when(text.isNotNull(), F.array_join(encoded, ""))


def station_url(base: Column, network_id: Column) -> Column:
    return F.concat(base, F.lit("/"), percent_encode(network_id))


def weather_url(base: Column, coordinates: Column) -> Column:
    return F.concat(base, F.lit("&q="), percent_encode(coordinates))
