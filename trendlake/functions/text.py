"""Title tokenisation and tag normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.columns import ColumnOrName


def title_terms(title: ColumnOrName) -> Column:
    """Lowercase a title and tokenise it into distinct sequences of Unicode letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"\p{L}+"), 0))


def normalise_tag(tag: ColumnOrName) -> Column:
    """Trim and lowercase a tag, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(tag)), F.lit(""))
