"""Mix sources to target weights with exact word counts.

Each source gets a word budget. Its documents are ordered pseudo-randomly and repeated for as many full epochs as fit,
and the last epoch is truncated where the cumulative word count reaches the budget. Only sizes and keys are sorted and
summed, in blocks, so a source of any size is distributed across all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.frames import pack_documents, create_literal_df
from trendlake.llm.words import NOT_SPACE, truncate_to_words, word_count
from trendlake.operators.joins import skew_join, broadcast_if_small
from trendlake.operators.running import earlier, later, with_running_aggregates
from trendlake.sources.scratch import materialize, materialize_with_metrics

SourceWeights = DataFrame | Mapping[str | None, float]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, ordered by code point with null last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "source"], rank=earlier(F.sum, F.lit(1))
    )
    cycle_index = F.coalesce("rank", F.lit(0)) % len(cycle)
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _source_targets(
    doc_sizes: DataFrame, weights: SourceWeights, budget: int | None, max_epochs: float
) -> DataFrame:
    """Return each `source` with its `source_size` and its `target` word count, `min(cap, scale * weight)`.

    Sources reach their caps in order of `cap / weight`. Assuming that all preceding sources are capped gives a
    candidate scale for the rest. No candidate exceeds the true scale and one equals it, so the maximum is used.
    """
    if isinstance(weights, Mapping):
        weights = create_literal_df(
            doc_sizes.sparkSession, weights.items(), "source string, weight double"
        )
    valid_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        skew_join(source_sizes, valid_weights, ["source"], "left"),
        words=F.sum("source_size"),
    )

    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    weighted = sources.filter(weight.isNotNull()).withColumn("full_at", cap / weight)
    totals = with_running_aggregates(
        weighted,
        [],
        ["full_at", "source"],
        capped=earlier(F.sum, cap),
        rest=later(F.sum, weight),
    )
    remaining_budget = F.lit(
        metrics["words"] if budget is None else budget
    ) - F.coalesce("capped", F.lit(0.0))
    (scale,) = totals.agg(
        F.max(remaining_budget / (weight + F.coalesce("rest", F.lit(0.0))))
    ).first()
    target = F.least(cap, F.coalesce(weight * (scale or 0.0), F.lit(0.0)))
    return sources.select("source", "source_size", target.alias("target"))


def plan_source_mixture(
    docs: DataFrame,
    weights: SourceWeights,
    budget: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a mixture.

    The budget is allocated by weight. A source is capped at `max_epochs` times its size, and any shortfall is
    redistributed to the other sources by weight. Each source's words sum to its target, rounded to a whole word.

    The output has one row per input row. A null or empty text has size 0 and contributes nothing. A null source is
    treated as a separate source. Duplicate rows count separately and are adjacent in the sort order. Other columns are
    ignored. The result depends on the seed, but not on row order or partitioning.

    Args:
        weights: Per-source weights, as a mapping or a DataFrame of `source` and `weight`. A source without a positive
            weight contributes nothing.
        budget: Total number of words to sample. Defaults to the total word count of the documents.

    Returns:
        `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and full `epochs`, the sort `key`
        within the source, and the number of words `taken` from the document, including repeats.
    """
    if max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError("max_epochs must be positive, and budget must not be negative")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            _random_key(seed).alias("key"),
        )
    )
    targets = broadcast_if_small(
        _source_targets(doc_sizes, weights, budget, max_epochs)
    )
    ordered = with_running_aggregates(
        doc_sizes, ["source"], ["key", "doc_id"], before=earlier(F.sum, "size")
    )

    quota = F.round("target").cast("long")
    epochs = F.call_function("div", quota, F.greatest("source_size", F.lit(1)))
    remaining_quota = (
        quota - epochs * F.col("source_size") - F.coalesce("before", F.lit(0))
    )
    sampled_words = epochs * F.col("size") + F.greatest(
        F.least(remaining_quota, "size"), F.lit(0)
    )
    return skew_join(ordered, targets, ["source"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        epochs.alias("epochs"),
        "key",
        sampled_words.alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    budget: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the documents sampled by `plan_source_mixture`, with all columns and one row per repetition.

    The document that exhausts a source's budget is truncated after the last sampled word. Documents without words are
    dropped. Rows are selected by comparing their key with the source's cutoff key, so texts are not shuffled unless
    there are too many sources to broadcast.
    """
    plan = plan_source_mixture(docs, weights, budget, max_epochs, seed)
    plan = materialize(
        plan.withColumn("part", F.col("taken") - F.col("epochs") * F.col("size"))
    )
    last_key = F.max(F.when(F.col("part") > 0, F.col("key")))
    cutoffs = materialize(
        plan.groupBy("source").agg(
            F.max("epochs").alias("whole_epochs"), last_key.alias("last_key")
        )
    )
    cutoffs = broadcast_if_small(cutoffs)

    non_blank = pack_documents(
        docs.filter(F.col("text").rlike(NOT_SPACE)),
        source=F.col("source"),
        key=_random_key(seed),
    )
    joined = skew_join(non_blank, cutoffs, ["source"])
    repeats = F.col("whole_epochs") + F.when(
        F.col("key") < F.col("last_key"), 1
    ).otherwise(0)
    full_docs = joined.select(
        "document", F.explode(F.array_repeat(F.lit(True), repeats.cast("int")))
    ).select("document")

    is_cutoff = F.col("key") == F.col("last_key")
    cutoff_sizes = (
        skew_join(plan, cutoffs, ["source"])
        .filter(is_cutoff & (F.col("part") > 0))
        .select("source", "part")
    )
    cutoff_docs = (
        joined.filter(is_cutoff)
        .groupBy("source")
        .agg(F.first("document").alias("document"))
    )
    truncated_doc = F.col("document").withField(
        "text", truncate_to_words(F.col("document.text"), F.col("part"))
    )
    partial_docs = skew_join(cutoff_sizes, cutoff_docs, ["source"]).select(
        truncated_doc.alias("document")
    )
    return full_docs.union(partial_docs).select("document.*")
