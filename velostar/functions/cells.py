"""Cells on the globe, so that places near each other can be joined on equal cells.

The globe is cut into bands of equal latitude, and each band into cells about as wide as
the band is high.  Near the poles a band has few cells, so a circle touches about as
many cells there as anywhere else, and one that crosses the date line goes on behind it.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .geo import EARTH_RADIUS_KM, haversine_km

DEGREE_KM = EARTH_RADIUS_KM * math.pi / 180


def _cells_in(band: Column, size: float) -> Column:
    middle = (band + 0.5) * (size / DEGREE_KM) - 90
    return F.greatest(F.lit(1), F.floor(F.lit(360 * DEGREE_KM / size) * F.cos(F.radians(F.least(middle, F.lit(90.0)))))).cast("long")


def _band(latitude: Column, size: float) -> Column:
    return F.floor((latitude + 90) * (DEGREE_KM / size))


def _place(longitude: Column, cells: Column) -> Column:
    return F.floor((longitude + 180) / 360 * cells)


def _number(band: Column, place: Column, cells: Column) -> Column:
    return F.shiftleft(band, 32) + F.pmod(place, cells)


def cell(latitude: Column, longitude: Column, size: float) -> Column:
    """The cell, about ``size`` km wide and high, in which a valid position lies."""
    band = _band(latitude, size)
    cells = _cells_in(band, size)
    return _number(band, _place(longitude, cells), cells)


def cells_around(latitude: Column, longitude: Column, km: float, size: float) -> Column:
    """All cells of ``size`` km that hold a position within ``km`` of this one, each once."""
    reach = (km + 0.001) / DEGREE_KM
    pole = F.abs(latitude) + reach >= 90
    # The meridians that touch the circle; a circle around a pole meets all of them.
    aside = F.when(pole, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians(latitude))))) + 1e-9)
    bands = F.sequence(_band(F.greatest(latitude - reach, F.lit(-90.0)), size), _band(F.least(latitude + reach, F.lit(90.0)), size))

    def in_band(band: Column) -> Column:
        cells = _cells_in(band, size)
        first, last = _place(longitude - aside, cells), _place(longitude + aside, cells)
        return F.transform(F.sequence(first, F.least(last, first + cells - 1)), lambda place: _number(band, place, cells))

    return F.flatten(F.transform(bands, in_band))


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in whole metres."""
    return F.round(haversine_km(latitude, longitude, other_latitude, other_longitude) * 1000).cast("long")
