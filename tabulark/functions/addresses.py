"""Column expressions for parsing station names of the form ``City, ul. Street``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, substring_index, trim, upper


def is_street_address(name: Column | str) -> Column:
    """Check whether the name has a street part after a comma and is not a Prague station."""
    upper_name = upper(name)
    return upper_name.like("%,%UL%") & ~upper_name.contains("PRAGUE")


def extract_city(name: Column | str) -> Column:
    """Return the text before the first comma."""
    return substring_index(name, ",", 1)


def extract_street(name: Column | str) -> Column:
    """Extract up to 99 characters starting at the first ``ul.`` and stopping before any hyphen.

    Returns an empty string if the name does not contain ``ul.``.
    """
    return regexp_extract(name, r"(?i)ul\.[^-]{0,96}", 0)


def normalize_place_name(name: Column | str) -> Column:
    """Trim and lowercase a place name so that comparisons ignore case and surrounding spaces."""
    return lower(trim(name))
