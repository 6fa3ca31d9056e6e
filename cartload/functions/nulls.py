"""Missing-value tokens of headed CSV files.

A field whose whole text equals one of these tokens is read as NULL, quoted
or not. Matching is exact: case and surrounding spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 default missing-value tokens of the CSV loaders: the empty field,
# then the spellings of "not available", "null" and "not a number".
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_na_token(c: Column, tokens=NA_TOKENS) -> Column:
    """True when the text equals a missing-value token; NULL stays NULL."""
    return c.isin(list(tokens))


def null_if_token(c: Column, tokens=NA_TOKENS) -> Column:
    """The text itself, or NULL when it is a missing-value token."""
    return F.when(~c.isin(list(tokens)), c)


def null_tokens_in_array(arr: Column, tokens=NA_TOKENS) -> Column:
    """Replace every token element of a string array by NULL."""
    return F.transform(arr, lambda x: null_if_token(x, tokens))
