"""Motor racing pipelines: from API responses to point-in-time features, driver segments and winner forecasts.

The data covers multiple concurrent series, and a driver number or team name is unique only within its series. Features
are computed as of each qualifying session (the *anchor*), using only the data available by that date.
"""
