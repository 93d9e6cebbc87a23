"""Factories for small test corpora. All texts in these tests are synthetic, including spam and malformed pages."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "document",
    "key",
    "size",
    "words",
    "weight",
    "removed",
    "fingerprint",
    "quality",
    "a.b",
)

_SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro ta te ti to zü zé".split()
_STOP_WORDS = "the a of and to is in that".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 10**9) -> str:
    """Generate text that the operators treat as natural language. Each seed produces a different text."""
    rng = Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if position % 4 == 0
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for position in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = "".join(rng.choices(_SYLLABLES, k=3))
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a single-source documents DataFrame from texts, with ids starting at 0."""
    return make_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS`, with the column name as its literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İ K ß\N{NO-BREAK SPACE}動画 🎉\x00x\x1cy",
    generate_text(1, 60_000, 9_000),
]

# Edge-case texts, null ids and sources, a duplicate row, and an id shared by two different texts.
EDGE_CASE_ROWS = [
    *((doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(2, 40), None),
    (None, None, None),
    *[(-7, generate_text(3, 50, 10), "books")] * 2,
    (2**62, generate_text(4, 30), "books"),
    (2**62, generate_text(5, 30), ""),
]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from `EDGE_CASE_ROWS`, with the conflicting columns added."""
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))


def reference_connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component, by brute force over `has_edge(i, j)`."""
    labels = list(range(num_nodes))
    for j in range(num_nodes):
        for i in range(j):
            if labels[j] != labels[i] and has_edge(i, j):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return labels
