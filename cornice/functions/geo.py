"""Universal Transverse Mercator on GRS80 as native Column expressions.

Forward and inverse projection use Krüger's series in the third flattening
``n`` (the form given by Karney, 2011, truncated at n**3), which is accurate
to well under a millimetre inside a UTM zone.  The same formulas are also
given as plain Python functions for tests and small lookups.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS80 ellipsoid and the UTM grid constants.
A_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
K0 = 0.9996
FALSE_EASTING = 500000.0
UTM_NORTH_EPSG = 26900  # NAD83 / UTM codes are this plus the zone

_N = FLATTENING / (2 - FLATTENING)
_A = A_AXIS / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
_E = 2 * math.sqrt(_N) / (1 + _N)
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5,
    61 * _N ** 3 / 240,
]
_BETA = [
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96,
    _N ** 2 / 48 + _N ** 3 / 15,
    17 * _N ** 3 / 480,
]
_DELTA = [
    2 * _N - 2 * _N ** 2 / 3 - 2 * _N ** 3,
    7 * _N ** 2 / 3 - 8 * _N ** 3 / 5,
    56 * _N ** 3 / 15,
]


def central_meridian(zone):
    return zone * 6 - 183


def standard_zone(lon) -> Column:
    """The UTM zone whose 6-degree band holds a longitude."""
    return (F.floor((lon + 180) / 6) + 1).cast("int")


def to_utm(lat: Column, lon: Column, zone: Column) -> tuple[Column, Column]:
    """(easting, northing) of a latitude/longitude in a UTM zone (northern grid)."""
    phi = F.radians(lat)
    lam = F.radians(lon - central_meridian(zone))
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - F.lit(_E) * F.atanh(F.lit(_E) * s))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(1 + t * t))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    easting = F.lit(FALSE_EASTING) + F.lit(K0 * _A) * eta
    northing = F.lit(K0 * _A) * xi
    return easting, northing


def from_utm(easting: Column, northing: Column, zone: Column) -> tuple[Column, Column]:
    """(latitude, longitude) of a northern-hemisphere UTM coordinate."""
    xi = northing / F.lit(K0 * _A)
    eta = (easting - F.lit(FALSE_EASTING)) / F.lit(K0 * _A)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(phi), F.degrees(lam) + central_meridian(zone)


def py_to_utm(lat: float, lon: float, zone: int) -> tuple[float, float]:
    """Plain-Python twin of :func:`to_utm`."""
    phi = math.radians(lat)
    lam = math.radians(lon - (zone * 6 - 183))
    s = math.sin(phi)
    t = math.sinh(math.atanh(s) - _E * math.atanh(_E * s))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    xi = xi_p + sum(a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p) for j, a in enumerate(_ALPHA, 1))
    eta = eta_p + sum(a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p) for j, a in enumerate(_ALPHA, 1))
    return FALSE_EASTING + K0 * _A * eta, K0 * _A * xi


def py_from_utm(easting, northing, zone: int):
    """Twin of :func:`from_utm` for numbers or NumPy arrays."""
    xi = northing / (K0 * _A)
    eta = (easting - FALSE_EASTING) / (K0 * _A)
    xi_p = xi - sum(b * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, b in enumerate(_BETA, 1))
    eta_p = eta - sum(b * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, b in enumerate(_BETA, 1))
    chi = np.arcsin(np.sin(xi_p) / np.cosh(eta_p))
    phi = chi + sum(d * np.sin(2 * j * chi) for j, d in enumerate(_DELTA, 1))
    lam = np.arctan2(np.sinh(eta_p), np.cos(xi_p))
    return np.degrees(phi), np.degrees(lam) + zone * 6 - 183


_SEQ = [0]


def _tmp(name: str) -> str:
    _SEQ[0] += 1
    return f"_geo{_SEQ[0]}_{name}"


def add_utm(df: DataFrame, lat: str, lon: str, zone: str, out_e: str, out_n: str) -> DataFrame:
    """Add (easting, northing) of columns ``lat``/``lon`` in UTM ``zone``.

    Every intermediate term is its own column, so each is computed once per
    row and the generated code stays small.
    """
    phi, lam, s, t, xi, eta = (_tmp(n) for n in ("phi", "lam", "s", "t", "xi", "eta"))
    df = df.withColumn(phi, F.radians(F.col(lat))) \
        .withColumn(lam, F.radians(F.col(lon) - central_meridian(F.col(zone)))) \
        .withColumn(s, F.sin(F.col(phi)))
    df = df.withColumn(t, F.sinh(F.atanh(F.col(s)) - F.lit(_E) * F.atanh(F.lit(_E) * F.col(s))))
    df = df.withColumn(xi, F.atan2(F.col(t), F.cos(F.col(lam)))) \
        .withColumn(eta, F.atanh(F.sin(F.col(lam)) / F.sqrt(1 + F.col(t) * F.col(t))))
    x, e = F.col(xi), F.col(eta)
    xs, es = x, e
    for j, a in enumerate(_ALPHA, start=1):
        xs = xs + F.lit(a) * F.sin(2 * j * x) * F.cosh(2 * j * e)
        es = es + F.lit(a) * F.cos(2 * j * x) * F.sinh(2 * j * e)
    df = df.withColumn(out_e, F.lit(FALSE_EASTING) + F.lit(K0 * _A) * es) \
        .withColumn(out_n, F.lit(K0 * _A) * xs)
    return df.drop(phi, lam, s, t, xi, eta)


def add_latlon(df: DataFrame, easting: str, northing: str, zone: str, out_lat: str, out_lon: str) -> DataFrame:
    """Add (latitude, longitude) of northern-hemisphere UTM columns."""
    xi, eta, xp, ep, chi = (_tmp(n) for n in ("xi", "eta", "xp", "ep", "chi"))
    df = df.withColumn(xi, F.col(northing) / F.lit(K0 * _A)) \
        .withColumn(eta, (F.col(easting) - F.lit(FALSE_EASTING)) / F.lit(K0 * _A))
    x, e = F.col(xi), F.col(eta)
    xps, eps = x, e
    for j, b in enumerate(_BETA, start=1):
        xps = xps - F.lit(b) * F.sin(2 * j * x) * F.cosh(2 * j * e)
        eps = eps - F.lit(b) * F.cos(2 * j * x) * F.sinh(2 * j * e)
    df = df.withColumn(xp, xps).withColumn(ep, eps)
    df = df.withColumn(chi, F.asin(F.sin(F.col(xp)) / F.cosh(F.col(ep))))
    c = F.col(chi)
    phis = c
    for j, d in enumerate(_DELTA, start=1):
        phis = phis + F.lit(d) * F.sin(2 * j * c)
    df = df.withColumn(out_lat, F.degrees(phis)) \
        .withColumn(out_lon, F.degrees(F.atan2(F.sinh(F.col(ep)), F.cos(F.col(xp)))) + central_meridian(F.col(zone)))
    return df.drop(xi, eta, xp, ep, chi)


POSITION_FIELDS = ["latitude", "longitude", "easting", "northing", "utm_zone"]


def add_position(df: DataFrame, lat: str, lon: str, easting: str, northing: str, zone: str,
                 prefix: str = "") -> DataFrame:
    """Resolve one position per row from whichever coordinate columns are present.

    A full latitude/longitude pair wins; easting and northing are then
    recomputed in ``zone`` when given, else in the longitude's standard zone.
    Otherwise easting, northing and zone give latitude and longitude.  Adds
    ``prefix`` + latitude, longitude, easting, northing, utm_zone.
    """
    has_ll = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    has_en = F.col(easting).isNotNull() & F.col(northing).isNotNull() & F.col(zone).isNotNull()
    z, fe, fn, ilat, ilon, hl, he = (_tmp(n) for n in ("z", "fe", "fn", "ilat", "ilon", "hl", "he"))
    df = df.withColumn(hl, has_ll).withColumn(he, has_en)
    df = df.withColumn(z, F.when(F.col(hl), F.coalesce(F.col(zone), standard_zone(F.col(lon))))
                       .when(F.col(he), F.col(zone)).cast("int"))
    df = add_utm(df, lat, lon, z, fe, fn)
    df = add_latlon(df, easting, northing, zone, ilat, ilon)
    hlc, hec = F.col(hl), F.col(he)
    df = (
        df.withColumn(prefix + "latitude", F.when(hlc, F.col(lat)).when(hec, F.col(ilat)))
        .withColumn(prefix + "longitude", F.when(hlc, F.col(lon)).when(hec, F.col(ilon)))
        .withColumn(prefix + "easting", F.when(hlc, F.col(fe)).when(hec, F.col(easting)))
        .withColumn(prefix + "northing", F.when(hlc, F.col(fn)).when(hec, F.col(northing)))
        .withColumn(prefix + "utm_zone", F.col(z))
    )
    return df.drop(z, fe, fn, ilat, ilon, hl, he)


def epsg_of_zone(zone: Column) -> Column:
    """NAD83 / UTM EPSG code of a zone number (26900 + zone)."""
    return (F.lit(26900) + zone).cast("int")
