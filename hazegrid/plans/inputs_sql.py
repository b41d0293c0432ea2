"""DuckDB reference queries for the cleaned input tables, which the other queries build on.

All reference queries are deliberately naive, using full-table windows and cross joins, so that they
are independent of the job implementations they validate.
"""

from collections.abc import Iterable

from hazegrid.domain import AOD_VALUES, MET_VARIABLES, POSITION, WEATHER_MEASURES
from hazegrid.sources.schemas import LOGGED_MODELS


def expand_template(template: str, values: Iterable, separator: str = ", ") -> str:
    """Substitute each value for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(value)) for value in values)


def nullify_non_finite(table: str, columns: Iterable[str]) -> str:
    """Build a query that replaces NaN and infinite values in ``columns`` with null."""
    return f"SELECT * REPLACE ({expand_template('CASE WHEN isfinite(@) THEN @ END AS @', columns)}) FROM {table}"


RETRIEVALS = "SELECT * REPLACE (CASE WHEN isfinite(aod) AND aod <> -999 THEN aod END AS aod) FROM aod_obs"

HOURLY_WEATHER = nullify_non_finite("met_hourly", (*POSITION, *MET_VARIABLES))

GROUND = nullify_non_finite("ground_readings", (*POSITION, "pm25"))

PANEL = nullify_non_finite(
    "(SELECT DISTINCT * FROM station_days)",
    (*POSITION, "pm25", *AOD_VALUES, "aod_coverage", *WEATHER_MEASURES),
)

MASKED_PANEL = f"SELECT * REPLACE ({expand_template('nullif(@, -1) AS @', AOD_VALUES)}) FROM ({PANEL})"

PREDICTIONS = nullify_non_finite(
    "prediction_log",
    ("pm25", "aod_mean", *(f"pred_{model}" for model in LOGGED_MODELS)),
)
