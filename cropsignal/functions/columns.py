"""Column expressions for cleaning keys, parsing numbers and deriving labels.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions. (?U) makes \s match every Unicode white space.
UNICODE_SPACE = r"(?U)\s"
EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. No NaN, Infinity, hex or type suffixes.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """Region or province key: drop every Unicode white space, upper-case.

    NULL stays NULL, so a missing key never joins anything.
    """
    return F.upper(F.regexp_replace(_col(c).cast("string"), UNICODE_SPACE, ""))


def trimmed(c) -> Column:
    """Text with Unicode white space removed from both ends."""
    return F.regexp_replace(_col(c).cast("string"), EDGE_SPACE, "")


def to_measure(c) -> Column:
    """Parse a measure written as text; anything but a plain number is NULL.

    Empty cells, ``NA``, ``n/a``, ``-``, ``NaN`` and ``1.2d`` all become NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def nan_to_null(c) -> Column:
    """A double column with NaN turned into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_year(c) -> Column:
    """Parse a year: a whole decimal number (``2003.0`` is 2003), else NULL."""
    d = to_measure(c)
    return F.when((d % 1) == 0, d.try_cast("int"))


def typed_cell(c, kind: str) -> Column:
    """A text cell as ``kind``, by the rules for measures and years; what doesn't fit is NULL."""
    if kind in ("double", "float"):
        return to_measure(c).cast(kind)
    if kind in ("int", "integer", "bigint", "long"):
        return F.when((to_measure(c) % 1) == 0, F.regexp_replace(trimmed(c), r"\.0*$", "").try_cast(kind))
    return _col(c).try_cast(kind)


def moisture_stress(vpd, soil) -> Column:
    """Vapour pressure deficit per unit of soil moisture; NULL when moisture is 0."""
    return F.try_divide(_col(vpd), F.when(_col(soil) != 0, _col(soil)))


def threshold_label(c, threshold: float) -> Column:
    """Outbreak label: NULL stays NULL, at most the threshold is 0, above it 1."""
    c = _col(c)
    return F.when(c.isNotNull(), (c > F.lit(threshold)).cast("int"))


def presence_label(c) -> Column:
    """Presence label: NULL stays NULL, exactly 0 is 0, anything else is 1."""
    c = _col(c)
    return F.when(c.isNotNull(), (c != 0).cast("int"))


def lookup_label(c, mapping: Mapping[str, str]) -> Column:
    """Dictionary lookup that falls back to the input text."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), _col(c))


def title_words(c) -> Column:
    """Capitalise the first letter of every run of letters, lower-case the rest.

    ``2m`` becomes ``2M``, as a title-cased Python string would.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2)))),
        ).otherwise(t),
    )
    return F.array_join(cased, "")


# Display names of the five core measures in charts and correlation tables.
MEASURE_DISPLAY_NAMES = {
    "precipitation_sum": "Total Precipitation",
    "relative_humidity_2m_mean": "Relative Humidity",
    "vapour_pressure_deficit_max": "Vapour Pressure Deficit",
    "soil_moisture_0_to_7cm_mean": "Soil Moisture",
    "temperature_2m_max": "Maximum Temperature",
}

# Labels of the regression slopes in the interval chart.
REGRESSION_LABELS = {
    "temperature_2m_max": "Max temperature",
    "vapour_pressure_deficit_max": "Vapour pressure deficit",
    "relative_humidity_2m_mean": "Relative humidity",
    "precipitation_sum": "Total precipitation",
    "soil_moisture_0_to_7cm_mean": "Soil moisture",
}

# Names of the classifier features, keyed by the text before the first "_m".
FEATURE_DISPLAY_NAMES = {
    "temp": "Maximum Temperature",
    "vpd": "Vapour Pressure Deficit",
    "soil": "Soil Moisture",
    "precip_sum": "Total Precipitation",
    "humidity": "Relative Humidity",
}


def variable_label(c) -> Column:
    """Readable name of a measure column.

    Fixed names for the core measures; otherwise ``_`` and ``-`` runs become
    a space, camelCase is split, spaces collapse, words are title-cased and
    ``Vpd`` becomes ``VPD``.
    """
    c = _col(c)
    spaced = F.regexp_replace(c, r"[_-]+", " ")
    spaced = F.regexp_replace(spaced, r"(\p{Ll})(\p{Lu})", "$1 $2")
    spaced = F.trim(F.regexp_replace(spaced, r" +", " "))
    generic = F.regexp_replace(title_words(spaced), "Vpd", "VPD")
    return F.coalesce(lookup_fixed(c, MEASURE_DISPLAY_NAMES), generic)


def lookup_fixed(c, mapping: Mapping[str, str]) -> Column:
    """Dictionary lookup that gives NULL for keys not in the mapping."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def feature_label(c) -> Column:
    """Display name of a season feature from the text before its first ``_m``."""
    stem = F.substring_index(_col(c), "_m", 1)
    return F.trim(lookup_label(stem, FEATURE_DISPLAY_NAMES))
