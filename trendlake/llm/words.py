"""Word tokenization helpers and stop words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WORD = NOT_SPACE + "+"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the a an of and or to in on at by for with from as is are was were be been have has had it this that not but
    der die das den dem des ein eine einen und oder zu in im von mit auf für als ist sind war hat sich nicht es
    le la les un une des du de et ou à au en dans sur pour par avec est sont que qui ne pas il ce se
    el la los las un una del de y o a al en por para con es son que no se lo su como
    """.split())


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of `pattern`, by default words delimited by ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, as defined by `extract_words`."""
    return F.size(extract_words(text)).cast("long")


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate a text after `max_words` words, preserving its original whitespace."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, max_words.cast("int")
        ),
        "",
    )


def index_range(count: Column, step: int = 1) -> Column:
    """Return the array 0, `step`, ... below `count`. Unlike `sequence`, it is empty if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )
