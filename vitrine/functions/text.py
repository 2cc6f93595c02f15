"""Column expressions for tokenizing text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
)


def split_literal(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, keeping empty strings."""
    return split(text, re.escape(separator), -1)


def tokens(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, trim surrounding spaces and drop empty tokens."""
    return array_remove(
        transform(split_literal(text, separator), lambda token: trim(token)), ""
    )


def extract_ascii_terms(text: Column | str) -> Column:
    """Extract each maximal sequence of ASCII letters and digits as a lowercase term."""
    return transform(
        regexp_extract_all(text, lit("[A-Za-z0-9]+"), 0), lambda term: lower(term)
    )
