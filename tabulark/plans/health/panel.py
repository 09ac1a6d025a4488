"""Schema and train/test split for the country panel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabulark.operators.splits import stratified_split

ROW_ID = "row_id"
TARGET = "life_expectancy"
STATUSES = ("Developed", "Developing")
TEST_SHARE = 0.3

MEASURE_TYPES = {
    "life_expectancy": "double",
    "adult_mortality": "int",
    "infant_deaths": "int",
    "alcohol": "double",
    "percentage_expenditure": "double",
    "hepatitis_b": "int",
    "measles": "int",
    "bmi": "double",
    "under_five_deaths": "int",
    "polio": "int",
    "total_expenditure": "double",
    "diphtheria": "int",
    "hiv_aids": "double",
    "gdp": "double",
    "population": "double",
    "thinness_1_19_years": "double",
    "thinness_5_9_years": "double",
    "income_composition_of_resources": "double",
    "schooling": "double",
}
MEASURES = tuple(MEASURE_TYPES)
BIMODAL_MEASURES = (
    "income_composition_of_resources",
    "thinness_5_9_years",
    "thinness_1_19_years",
)
MEASURES_WITH_NULLS = (
    "adult_mortality",
    "alcohol",
    "hepatitis_b",
    "bmi",
    "polio",
    "total_expenditure",
    "diphtheria",
    "gdp",
    "population",
    "thinness_1_19_years",
    "thinness_5_9_years",
    "income_composition_of_resources",
    "schooling",
)

# The year is read as a string because it is a categorical feature.
CSV_SCHEMA = "row_id long, country string, year string, status string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in MEASURE_TYPES.items()
)


def split_panel(panel_df: DataFrame, seed: int) -> DataFrame:
    return stratified_split(panel_df, ROW_ID, "status", TEST_SHARE, seed)
