"""Unit conversions of raw readings, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion constants: water kg/s per gal/min is 63/1000, m3/h per ft3/min is 1.6990107955.
GPM_TO_KGS_NUM = 63.0
GPM_TO_KGS_DEN = 1000.0
CFM_TO_M3H = 1.6990107955
REVS_TO_RPM = 60.0
# Specific heat of water in J/(kg K), used for coil thermal power.
WATER_HEAT_CAPACITY = 4186.0


def fahrenheit_to_celsius(c: Column) -> Column:
    return (c - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def gpm_to_kgs(c: Column) -> Column:
    return c * F.lit(GPM_TO_KGS_NUM) / F.lit(GPM_TO_KGS_DEN)


def cfm_to_m3h(c: Column) -> Column:
    return c * F.lit(CFM_TO_M3H)


def revs_to_rpm(c: Column) -> Column:
    return c * F.lit(REVS_TO_RPM)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that every missing value is handled one way."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def coil_power(flow_kgs: Column, entering: Column, returning: Column) -> Column:
    """Thermal power in W: mass flow x heat capacity x |entering - return temperature|."""
    return flow_kgs * F.lit(WATER_HEAT_CAPACITY) * F.abs(entering - returning)
