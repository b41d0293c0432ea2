"""Physical quantities that relate aerosol optical depth and weather to ground-level pollution."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, col, degrees, lit, pmod, try_divide

from hazegrid.functions.missing import as_column

# Air is stagnant below both thresholds: daily mean wind speed (m/s) and minimum boundary-layer height (m).
STAGNANT_WIND = 2.0
STAGNANT_MIXING_HEIGHT = 500.0


def wind_direction(u_wind: Column | str, v_wind: Column | str) -> Column:
    """Return the wind vector angle in [0, 360), counterclockwise from east (not a compass bearing), or 0 if calm."""
    # Adding 0.0 normalizes negative zero, which atan2 would otherwise treat as pointing west.
    angle = degrees(atan2(as_column(v_wind) + 0.0, as_column(u_wind) + 0.0))
    return pmod(angle, lit(360.0))


def dilution_ratio(amount: Column | str, volume: Column | str) -> Column:
    """Return ``amount / (volume + 1)``, or null if the divisor is 0. Adding 1 keeps the ratio finite at zero volume."""
    return try_divide(amount, as_column(volume) + 1)


def is_stagnant() -> Column:
    """Check whether a day has both low wind speed and a shallow boundary layer."""
    return (col("speed_mean") < STAGNANT_WIND) & (
        col("pblh_min") < STAGNANT_MIXING_HEIGHT
    )


def convert_wavelength(
    aod: Column | str, source: float = 650, target: float = 550, alpha: float = 1.2
) -> Column:
    """Convert AOD from the ``source`` to the ``target`` wavelength (nm) using the Angstrom exponent ``alpha``."""
    return as_column(aod) * (target / source) ** -alpha
