"""Table schemas, metric-code groups and default parameters.

Column names follow the source files. Temperatures are Celsius doubles; ``dt`` is the first day of
a month (1 January for yearly data).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Earliest month kept by the cleaning jobs is the month *after* this date (strict comparison):
# the first month of the global record that every local reading must refer to.
DEFAULT_CUTOFF = _dt.date(1755, 9, 1)

# Decimal type used for the exact global measures of the global month table.
EXACT_DECIMAL = T.DecimalType(38, 9)

TEMP = "AverageTemperature"
UNCERTAINTY = "AverageTemperatureUncertainty"

# First and last year column of the wide indicator table.
FIRST_YEAR = 1960
LAST_YEAR = 2015
YEAR_COLUMNS = [f"yr_{y}" for y in range(FIRST_YEAR, LAST_YEAR + 1)]
INDICATOR_ID_COLUMNS = ["countryName", "countryCode", "metric", "metricCode"]

CITY_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField(TEMP, T.DoubleType()),
        T.StructField(UNCERTAINTY, T.DoubleType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Latitude", T.StringType()),
        T.StructField("Longitude", T.StringType()),
    ]
)
MAJOR_CITY_SCHEMA = CITY_SCHEMA
CLEAN_CITY_SCHEMA = T.StructType(CITY_SCHEMA.fields + [T.StructField("major_city", T.LongType())])

STATE_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField(TEMP, T.DoubleType()),
        T.StructField(UNCERTAINTY, T.DoubleType()),
        T.StructField("State", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField(TEMP, T.DoubleType()),
        T.StructField(UNCERTAINTY, T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

GLOBAL_MEASURES = [
    "LandAverageTemperature",
    "LandMaxTemperature",
    "LandMinTemperature",
    "LandAndOceanAverageTemperature",
]
GLOBAL_COLUMNS = [c for m in GLOBAL_MEASURES for c in (m, m + "Uncertainty")]
# Columns of the global month table that are stored as exact decimals; the land average pair
# stays double.
GLOBAL_DECIMAL_COLUMNS = GLOBAL_COLUMNS[2:]

GLOBAL_SCHEMA = T.StructType(
    [T.StructField("dt", T.DateType())] + [T.StructField(c, T.DoubleType()) for c in GLOBAL_COLUMNS]
)
GLOBAL_MONTH_SCHEMA = T.StructType(
    [T.StructField("dt", T.DateType())]
    + [
        T.StructField(c, EXACT_DECIMAL if c in GLOBAL_DECIMAL_COLUMNS else T.DoubleType())
        for c in GLOBAL_COLUMNS
    ]
)

INDICATOR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in INDICATOR_ID_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in YEAR_COLUMNS]
    + [T.StructField("empty", T.DoubleType())]
)

LONG_SCHEMA = T.StructType(
    [T.StructField("dt", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in INDICATOR_ID_COLUMNS]
    + [T.StructField("statistic", T.DoubleType())]
)

# Metric codes of the four indicator subjects. A code may belong to more than one subject (the two
# survival-to-65 codes are in both life and health), so each subject is filtered independently.
SUBJECT_CODES: dict[str, tuple[str, ...]] = {
    "urban": ("SP.URB.GROW", "SP.URB.TOTL.IN.ZS", "SP.URB.TOTL"),
    "life": (
        "SP.DYN.TO65.MA.ZS",
        "SP.DYN.TO65.FE.ZS",
        "SP.DYN.IMRT.IN",
        "SP.DYN.AMRT.MA",
        "SP.DYN.AMRT.FE",
        "SP.DYN.LE00.IN",
        "SP.DYN.LE00.MA.IN",
        "SP.DYN.LE00.FE.IN",
        "SP.DYN.CDRT.IN",
    ),
    "population": (
        "SP.POP.TOTL",
        "SP.POP.TOTL.MA.ZS",
        "SP.POP.TOTL.FE.ZS",
        "SP.POP.GROW",
        "SP.DYN.TFRT.IN",
        "SP.DYN.CBRT.IN",
    ),
    "health": (
        "SH.XPD.PCAP",
        "SH.XPD.TOTL.CD",
        "SH.STA.OW15.ZS",
        "SN.ITK.DEFC.ZS",
        "SP.DYN.TO65.FE.ZS",
        "SP.DYN.TO65.MA.ZS",
    ),
}
SUBJECTS = tuple(SUBJECT_CODES)

# Metric labels and codes used by the cross-subject questions.
MALE_SURVIVAL_LABEL = "Survival to age 65, male (% of cohort)"
DEATH_RATE_LABEL = "Death rate, crude (per 1,000 people)"
POPULATION_LABEL = "Population, total"
LIFE_EXPECTANCY_CODE = "SP.DYN.LE00.IN"
UNDERNOURISHED_CODE = "SN.ITK.DEFC.ZS"
URBAN_GROWTH_CODE = "SP.URB.GROW"
DEATH_RATE_CODE = "SP.DYN.CDRT.IN"
POPULATION_GROWTH_CODE = "SP.POP.GROW"
FERTILITY_CODE = "SP.DYN.TFRT.IN"

# Schema of the raw source tables by name, as the load jobs receive them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "city_temps": CITY_SCHEMA,
    "major_city_temps": MAJOR_CITY_SCHEMA,
    "state_temps": STATE_SCHEMA,
    "country_temps": COUNTRY_SCHEMA,
    "global_temps": GLOBAL_SCHEMA,
    "country_indicators": INDICATOR_SCHEMA,
}
TEMPERATURE_TABLES = ("city_temps", "major_city_temps", "state_temps", "country_temps", "global_temps")

# Key of each temperature table once modeled or cleaned.
PLACE_KEYS: dict[str, list[str]] = {
    "city_temps": ["dt", "City"],
    "major_city_temps": ["dt", "City"],
    "state_temps": ["dt", "State"],
    "country_temps": ["dt", "Country"],
    "global_temps": ["dt"],
}
