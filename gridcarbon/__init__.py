"""Carbon intensity of electricity grids, from hourly generation by operator and fuel."""

from gridcarbon.operators.emissions import with_emissions
from gridcarbon.operators.marts import fuel_mix, hourly_intensity
from gridcarbon.operators.staging import stage
from gridcarbon.session import build_session

__all__ = ["build_session", "fuel_mix", "hourly_intensity", "stage", "with_emissions"]
