"""Plain-Python reference implementations used to check the distributed operators."""

from __future__ import annotations

import math

A = 6378.137
F_ = 1 / 298.257223563
B = A * (1 - F_)


def vincenty_km(lat1, lon1, lat2, lon2, iterations=200):
    """Inverse geodesic distance on the WGS-84 ellipsoid (Vincenty's formulae), km."""
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(iterations):
        sin_l, cos_l = math.sin(lam), math.cos(lam)
        sin_s = math.hypot(cosU2 * sin_l, cosU1 * sinU2 - sinU1 * cosU2 * cos_l)
        if sin_s == 0:
            return 0.0
        cos_s = sinU1 * sinU2 + cosU1 * cosU2 * cos_l
        sigma = math.atan2(sin_s, cos_s)
        sin_a = cosU1 * cosU2 * sin_l / sin_s
        cos2a = 1 - sin_a ** 2
        cos2sm = cos_s - 2 * sinU1 * sinU2 / cos2a if cos2a else 0.0
        C = F_ / 16 * cos2a * (4 + F_ * (4 - 3 * cos2a))
        prev = lam
        lam = L + (1 - C) * F_ * sin_a * (sigma + C * sin_s * (cos2sm + C * cos_s * (-1 + 2 * cos2sm ** 2)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = cos2a * (A ** 2 - B ** 2) / B ** 2
    AA = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    BB = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = BB * sin_s * (cos2sm + BB / 4 * (cos_s * (-1 + 2 * cos2sm ** 2)
                                          - BB / 6 * cos2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * cos2sm ** 2)))
    return B * AA * (sigma - ds)


def sequential_fill(values: dict[int, float | None], neighbours: dict[int, set[int]]):
    """One ordered pass: missing nodes in ascending id take the mean of present neighbour values."""
    current = dict(values)
    out = {}
    for node in sorted(k for k, v in values.items() if v is None):
        vals = [current[j] for j in neighbours.get(node, ()) if j in current and current[j] is not None]
        out[node] = sum(vals) / len(vals) if vals else None
        if out[node] is not None:
            current[node] = out[node]
    return out
