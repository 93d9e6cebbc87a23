"""Detect license notices in documents, including reworded, reordered and line-wrapped variants."""

import re
from collections.abc import Collection, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import bind_once
from trendlake.llm.containment import containment_join
from trendlake.llm.frames import create_literal_df
from trendlake.llm.license_notices import (
    LICENSE_NOTICES,
    LICENSE_PHRASES,
    LicenseNotice,
)
from trendlake.llm.words import index_range, extract_words
from trendlake.sources.scratch import materialize

# Matches runs of a-z, digits and non-ASCII characters.
_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MENTIONS_TYPE = "array<struct<start: bigint, label: string>>"
_MATCHES_TYPE = "array<struct<start: bigint, label: string, containment: double>>"


def _tokens(phrase: str) -> list[str]:
    return re.findall(
        _TOKEN_PATTERN,
        phrase.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def _find_phrase_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the start index and label of every exact phrase match in `words`."""
    first_tokens = sorted({_tokens(phrase)[0] for phrase in phrases})

    def match_phrases_at(start: Column) -> Column:
        mentions = (
            F.when(
                F.slice(words, start + 1, len(tokens)) == F.lit(tokens),
                F.struct(start, F.lit(label)),
            )
            for tokens, label in zip(map(_tokens, phrases), phrases.values())
        )
        return F.array_compact(F.array(*mentions).cast(_MENTIONS_TYPE))

    starts = F.filter(
        index_range(F.size(words)), lambda start: words[start].isin(*first_tokens)
    )
    return F.flatten(F.transform(starts, match_phrases_at))


def _build_block_token_sets(
    words: Column, vocabulary: Collection[str], stride: int
) -> Column:
    """Return each block's token set, dropping out-of-vocabulary words since they cannot contribute to containment."""

    def split_into_blocks(masked_words: Column) -> Column:
        starts = index_range(F.size(masked_words), stride)
        blocks = F.transform(
            starts, lambda start: F.slice(masked_words, start + 1, 2 * stride)
        )
        return F.transform(
            blocks, lambda block: F.array_distinct(F.array_compact(block))
        )

    return bind_once(
        F.transform(words, lambda word: F.when(word.isin(*vocabulary), word)),
        split_into_blocks,
    )


def _match_notices(
    scanned_df: DataFrame,
    notices: Sequence[LicenseNotice],
    threshold: float,
    stride: int,
) -> DataFrame:
    """Match blocks against the notices and collect the `matches` per `row`. Rows without a match are omitted."""
    blocks_df = scanned_df.select(
        "row", F.posexplode("blocks").alias("block", "tokens")
    )
    token_sets_df = blocks_df.select(
        F.struct("row", (F.col("block").cast("long") * stride).alias("start")).alias(
            "key"
        ),
        "tokens",
    )
    candidates_df = containment_join(
        token_sets_df, [set(_tokens(notice.wording)) for notice in notices], threshold
    )
    keywords_df = create_literal_df(
        scanned_df.sparkSession,
        [
            (template_id, notice.label, _tokens(notice.naming))
            for template_id, notice in enumerate(notices)
        ],
        "template int, label string, naming array<string>",
    )
    matched_df = candidates_df.join(F.broadcast(keywords_df), "template").filter(
        F.size(F.array_except("naming", "shared")) == 0
    )
    matches = F.sort_array(F.collect_set(F.struct("key.start", "label", "containment")))
    return matched_df.groupBy("key.row").agg(matches.alias("matches"))


def _validate_scan_options(
    notices: Sequence[LicenseNotice], phrases: Collection[str], notice_words: int
) -> None:
    for notice in notices:
        notice_tokens = _tokens(notice.wording)
        if not 0 < len(notice_tokens) <= notice_words or not set(
            _tokens(notice.naming)
        ) <= set(notice_tokens):
            raise ValueError(
                f"A notice needs 1 to {notice_words} words, its naming words among them: {notice}"
            )
    if not all(map(_tokens, phrases)):
        raise ValueError("A phrase needs at least one word")


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
    notice_words: int = 32,
) -> DataFrame:
    """Find the license notices and license names in every document.

    Words are runs of letters and digits, with A-Z lowercased. Each text is split into blocks of `2 * notice_words`
    words with 50% overlap, so any passage of up to `notice_words` words fits within one block. A block matches a notice
    if it contains all of its `naming` keywords and at least a `threshold` fraction of its distinct words.

    Produces one row per input row, including duplicate rows and null ids. Null or empty text has no words, mentions or
    matches. All tied results are reported. Other columns are ignored.

    Returns:
        DataFrame with `doc_id`, `n_words`, and
        `mentions`: each occurrence of one of the `phrases`, as `start` (zero-based word index) and `label`;
        `matches`: each matching block, as `start`, `label` and `containment`;
        `labels`: the sorted, distinct labels from mentions and matches;
        `score`: 1 if there is a mention, otherwise the highest containment, or 0 if nothing matched.
    """
    _validate_scan_options(notices, phrases, notice_words)
    vocabulary = sorted(
        {token for notice in notices for token in _tokens(notice.wording)}
    )
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.col("words")
    # Materialize so the texts are read only once and row ids stay stable across task retries.
    scanned_df = materialize(
        docs.select(
            "doc_id", extract_words(lowercase_text, _TOKEN_PATTERN).alias("words")
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            _find_phrase_mentions(words, phrases).alias("mentions"),
            _build_block_token_sets(words, vocabulary, notice_words).alias("blocks"),
        )
    )
    with_matches_df = scanned_df.join(
        _match_notices(scanned_df, notices, threshold, notice_words), "row", "left"
    )
    matches = F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    max_containment = F.coalesce(F.array_max(matches["containment"]), F.lit(0.0))
    return with_matches_df.select(
        "doc_id",
        "n_words",
        "mentions",
        matches.alias("matches"),
        F.sort_array(F.array_union("mentions.label", matches["label"])).alias("labels"),
        F.when(F.size("mentions") > 0, 1.0).otherwise(max_containment).alias("score"),
    )
