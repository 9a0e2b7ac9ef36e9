"""Pricing and area parameters shared by every job.

The defaults are the service's published rule: a base price of 10000.0, a
demand sensitivity of 0.02, and three areas on the service's own coordinate
plane.  Every operator takes these as arguments so that a deployment with
other boxes or prices can reuse the same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Base price of an area and the demand sensitivity of the surge formula.
BASE_PRICE = 10000.0
SENSITIVITY = 0.02

# The two role words a report's type is matched against (ignoring case).
CONTRACTOR = "contractor"
CUSTOMER = "customer"
ROLES = (CONTRACTOR, CUSTOMER)


@dataclass(frozen=True)
class Box:
    """A closed-on-the-right box: lo < x <= hi, or lo <= x <= hi when closed_low."""

    name: str
    lon_low: float
    lon_high: float
    lat_low: float
    lat_high: float
    closed_low: bool


@dataclass(frozen=True)
class AreaRule:
    """Boxes tried in order; the first box holding the point names its area."""

    boxes: tuple[Box, ...] = field(
        default_factory=lambda: (
            # JAKARTA: 0 <= longitude <= 100 and 0 <= latitude <= 100
            Box("JAKARTA", 0.0, 100.0, 0.0, 100.0, closed_low=True),
            # BANDUNG: 100 < longitude <= 200 and 100 < latitude <= 200
            Box("BANDUNG", 100.0, 200.0, 100.0, 200.0, closed_low=False),
        )
    )
    # Every point outside the boxes, NaN and infinities included.
    fallback: str = "SURABAYA"

    @property
    def areas(self) -> tuple[str, ...]:
        return tuple(b.name for b in self.boxes) + (self.fallback,)


DEFAULT_AREAS = AreaRule()

# Topic names of the two logs.
POSITION_TOPIC = "position-reports"
RATE_TOPIC = "area-rates"
LOG_PARTITIONS = 10

# Prefix of a rendered rate line.
RATE_LINE_PREFIX = "Analytic Contractor Rate : "
