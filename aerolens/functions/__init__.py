"""Column-level helpers: pure expressions that stay inside Spark's code generation."""

from aerolens.functions.calendar import (
    SEASON_NAMES,
    WEEKDAY_NAMES,
    iso_instant,
    local_arrival_date,
    partition_date,
    season,
    utc_wall_clock,
    weekday_name,
)
from aerolens.functions.zones import valid_zone, valid_zone_ids

__all__ = [
    "SEASON_NAMES",
    "WEEKDAY_NAMES",
    "iso_instant",
    "local_arrival_date",
    "partition_date",
    "season",
    "utc_wall_clock",
    "valid_zone",
    "valid_zone_ids",
    "weekday_name",
]
