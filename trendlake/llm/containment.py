"""An exact set-similarity join that finds the sets containing at least a given fraction of a template's tokens.

Tokens are sorted globally by ascending frequency, and three lossless filters prune candidates before verification. See
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008. For a minimum overlap of `needed`:

- Length: the set has at least `needed` tokens.
- Prefix: the first shared token is not among the last `needed - 1` of the template.
- Position: from that token on, the set has at least `needed` tokens left.
"""

import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.frames import create_literal_df

_INDEX_SCHEMA = "token string, template int, needed int, template_tokens array<string>"


def _sort_tokens_by_frequency(
    sets_df: DataFrame, vocabulary: Collection[str]
) -> list[str]:
    """Sort the vocabulary by ascending document frequency. Collects at most one row per token to the driver."""
    tokens_df = sets_df.select(F.explode("tokens").alias("token")).filter(
        F.col("token").isin(*vocabulary)
    )
    frequency = dict(tokens_df.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))


def _build_prefix_index(
    templates: Sequence[Collection[str]], token_order: Sequence[str], threshold: float
) -> list[tuple]:
    entries = []
    for template_id, template in enumerate(templates):
        tokens = [token for token in token_order if token in template]
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        entries += [
            (token, template_id, min_overlap, tokens)
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return entries


def containment_join(
    sets_df: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Return all (set, template) pairs where the set contains at least a `threshold` fraction of the template's tokens.

    The sets are scanned twice and never shuffled. Only the template prefix index is broadcast, and its size does not
    grow with the data.

    Args:
        sets_df: A DataFrame with a `key` of any type and `tokens`, an array of distinct strings.

    Returns:
        `key`, `template` (its index in `templates`), the `shared` tokens, and the `containment` fraction.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    token_order = _sort_tokens_by_frequency(sets_df, sorted(set().union(*templates)))
    prefix_index = _build_prefix_index(templates, token_order, threshold)
    min_overlap = min((overlap for _, _, overlap, _ in prefix_index), default=1)
    indexed_tokens = F.lit(sorted({token for token, *_ in prefix_index})).cast(
        "array<string>"
    )

    filtered_df = sets_df.filter(
        (F.size("tokens") >= min_overlap) & F.arrays_overlap("tokens", indexed_tokens)
    )
    # array_intersect preserves the order of its first argument.
    ordered_df = filtered_df.select(
        "key",
        F.array_intersect(F.lit(token_order).cast("array<string>"), "tokens").alias(
            "tokens"
        ),
    )
    prefix = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - (min_overlap - 1), F.lit(0))
    )
    probes_df = ordered_df.select(
        "key", "tokens", F.posexplode(prefix).alias("position", "token")
    )
    candidates_df = probes_df.join(
        F.broadcast(
            create_literal_df(sets_df.sparkSession, prefix_index, _INDEX_SCHEMA)
        ),
        "token",
    ).filter(F.size("tokens") - F.col("position") >= F.col("needed"))
    # A pair can match on several tokens. Keep only the first match to deduplicate without a shuffle.
    verified_df = candidates_df.withColumn(
        "shared", F.array_intersect("template_tokens", "tokens")
    ).filter(
        (F.size("shared") >= F.col("needed")) & (F.get("shared", 0) == F.col("token"))
    )
    containment = F.size("shared") / F.size("template_tokens")
    return verified_df.select(
        "key", "template", "shared", containment.alias("containment")
    )
