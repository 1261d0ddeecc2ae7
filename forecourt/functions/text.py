"""Text normalization for cleaning and comparing names and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    trim,
    when,
)

# Word separators besides the space: other ASCII whitespace, and ASCII punctuation except
# the apostrophe, the backtick and the equals sign.
_SEPARATOR = r"""([\t\n\x0B\f\r!"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~])"""


def title_case(text: Column | str) -> Column:
    """Uppercase each word's first character and lowercase the rest: `s/a` becomes `S/A`.

    Spark's `initcap` only splits words on spaces, so a temporary space is inserted after each
    non-space separator. Most names have no such separator and use `initcap` directly.
    """
    padded = regexp_replace(text, _SEPARATOR, "$1 ")
    title_cased = regexp_replace(initcap(padded), f"{_SEPARATOR} ", "$1")
    return when(regexp_like(text, lit(_SEPARATOR)), title_cased).otherwise(
        initcap(text)
    )


def comparable_text(text: Column | str) -> Column:
    """Lowercase text, collapse and trim ASCII whitespace, and convert empty results to null."""
    return nullif(trim(regexp_replace(lower(text), r"\s+", " ")), lit(""))
