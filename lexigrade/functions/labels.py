"""Column expressions that derive class labels from raw fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entity tags that denote a location, and the labels for the binary task.
LOCATION_TAGS = ("GPE", "LOC")
LOCATION = "LOCATION"
NON_LOCATION = "NON-LOCATION"

# Standard review genres, bias classes ordered from left to right, and valid flag/bias combinations.
GENRES = ("books", "camera", "dvd", "health", "music", "software")
BIASES = ("left", "left-center", "least", "right-center", "right")
VALID_PAIRS = (
    "True left",
    "True right",
    "False left-center",
    "False least",
    "False right-center",
)


def location_label(tag: Column) -> Column:
    return F.when(tag.isin(*LOCATION_TAGS), LOCATION).otherwise(NON_LOCATION)


def flag_label(flag: Column) -> Column:
    """Convert a boolean to the string ``True`` or ``False``, preserving nulls."""
    return F.when(flag, "True").when(~flag, "False")


def joint_label(first: Column, second: Column) -> Column:
    """Concatenate two labels with a space, returning null if either is null."""
    return F.concat(first, F.lit(" "), second)
