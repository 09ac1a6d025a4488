"""Life expectancy: exploratory analysis, imputation and regression on country-by-year panel data."""
