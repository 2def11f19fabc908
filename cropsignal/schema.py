"""Names shared by every job: measures, seasons, codes and presets."""

from __future__ import annotations

# The eleven daily measures the weather archive serves, in request order.
DAILY_MEASURES = (
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "vapour_pressure_deficit_max",
    "soil_moisture_0_to_7cm_mean",
    "relative_humidity_2m_mean",
    "dew_point_2m_mean",
    "soil_temperature_0_to_7cm_mean",
    "wind_gusts_10m_mean",
    "wind_speed_10m_mean",
)

# The seven measures kept in monthly tables (the first seven daily measures).
MONTHLY_MEASURES = DAILY_MEASURES[:7]

# The five core measures that become classifier features, in the column
# order of the delivered monthly files.
CORE_MEASURES = (
    "temperature_2m_max",
    "vapour_pressure_deficit_max",
    "soil_moisture_0_to_7cm_mean",
    "relative_humidity_2m_mean",
    "precipitation_sum",
)

# Growing-season feature spec: (feature stem, source measure, aggregate).
# Feature order is the order the classifiers are trained with.
SEASON_FEATURES = (
    ("temp_max", "temperature_2m_max", "max"),
    ("vpd_max", "vapour_pressure_deficit_max", "max"),
    ("soil_moist_mean", "soil_moisture_0_to_7cm_mean", "mean"),
    ("precip_sum", "precipitation_sum", "sum"),
    ("humidity_mean", "relative_humidity_2m_mean", "mean"),
)

# May to August: the Canadian growing season.
SUMMER_MONTHS = (5, 6, 7, 8)
# September and October: the US season for regions outside the spring cohort.
AUTUMN_MONTHS = (9, 10)
# States whose wheat is spring-sown and therefore uses the summer season.
SPRING_STATES = ("ND", "SD", "MN", "MT")

# Province-average rows mixed into the Canadian impact reports.
PROVINCE_ROLLUP_CODES = ("AB", "MB", "SK")
# Every province code the province tables may carry.
PROVINCE_CODES = ("AB", "MB", "SK", "ON", "QC")

# Impact above this value is an outbreak year.
IMPACT_THRESHOLD = 0.01

# Study periods of the archive requests.
CA_START_DATE = "1995-01-01"
US_START_DATE = "2000-01-01"
STUDY_END_DATE = "2024-12-31"
DEFAULT_TIME_ZONE = "America/Edmonton"

# Forest presets of the two classifiers.
IMPACT_FOREST = dict(num_trees=1400, max_depth=14, features_per_split=3, min_leaf=10, seed=42)
INCIDENCE_FOREST = dict(num_trees=1200, max_depth=18, features_per_split=3, min_leaf=10, seed=42)

# Request pacing of the archive fetcher.
MAX_ATTEMPTS = 5
THROTTLE_PAUSE_SECONDS = 70


def season_suffix(months) -> str:
    """Feature-name suffix for a month range, for example ``_m5-8``."""
    months = sorted(months)
    return f"_m{months[0]}-{months[-1]}"
