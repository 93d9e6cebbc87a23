"""Document fingerprints from spot signatures: the content words that follow articles and forms of "to be".

Such anchors are frequent in running prose and rare in menus and adverts, so the signatures describe what a document
says rather than what surrounds it (Theobald et al., SIGIR 2008). Everything here is a built-in expression.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import bind_once
from trendlake.llm.frames import pack_documents
from trendlake.llm.jaccard import find_jaccard_components
from trendlake.llm.words import STOP_WORDS, index_range, extract_words
from trendlake.operators.joins import skew_join, broadcast_if_small
from trendlake.sources.scratch import materialize

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = frozenset("""
    the a an this that is are was were be
    der die das den dem ein eine ist sind
    le la les un une des du est sont
    el los las una del es son
    """.split())
# Chains stand for a text if they can cover this share of its words; in running prose they reach over half.
_MIN_COVERAGE = 0.25
# Fewer chains than this may all come from a stock phrase, so they must be able to cover the whole text.
_MIN_CHAINS = 8


def spot_signatures(
    text: Column, chain_words: int = 4, anchors: Collection[str] = ANCHORS
) -> Column:
    """The sorted, distinct 64-bit hashes of each anchor together with the next `chain_words` content words.

    Words are runs of letters and digits, lower-cased; stop words and anchors are not content. A chain may be cut short
    by the end of the text. If the distinct chains are too few to stand for the text, every run of `chain_words` + 1
    words is a signature too, and a shorter text, even a null or empty one, is one such run. So there is always at
    least one, and equal texts have equal signatures.
    """
    common = sorted({*STOP_WORDS, *anchors})
    span = chain_words + 1

    def chains(words: Column, content: Column) -> Column:
        def chain(place: Column, earlier_stops: Column) -> Column:
            # Of the words before this stop word, all but the earlier stop words are content.
            following = (
                F.get(content, place - earlier_stops + step)
                for step in range(chain_words)
            )
            return F.when(
                words[place].isin(*sorted(anchors)),
                F.xxhash64(words[place], *following),
            )

        stops = F.filter(
            index_range(F.size(words)), lambda place: words[place].isin(*common)
        )
        return F.sort_array(
            F.array_distinct(F.array_compact(F.transform(stops, chain)))
        )

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - span, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + step) for step in range(span))
            ),
        )

    def signatures(words: Column) -> Column:
        def completed(found: Column) -> Column:
            needed = F.when(F.size(found) < _MIN_CHAINS, 1.0).otherwise(
                _MIN_COVERAGE
            ) * F.size(words)
            enough = (F.size(found) > 0) & (F.size(found) * span >= needed)
            return F.when(enough, found).otherwise(
                F.sort_array(F.array_union(found, shingles(words)))
            )

        spots = bind_once(
            F.filter(words, lambda word: ~word.isin(*common)),
            lambda content: chains(words, content),
        )
        return bind_once(spots, completed)

    return bind_once(extract_words(F.lower(text), r"[\p{L}\p{M}\p{N}]+"), signatures)


def signatures_to_hex(signatures: Column) -> Column:
    """Signatures as one string of 16 lower-case hexadecimal digits each."""
    return F.lower(
        F.array_join(
            F.transform(
                signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
            "",
        )
    )


def with_signature_classes(signed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Add `class_id` to rows with a `doc_id` and `signatures`, replacing any column of that name.

    Two rows are linked if the Jaccard similarity of their signatures is `threshold` or more. `class_id` is the least id
    that links reach from a row, null if there is none. Rows with equal signatures are matched as one.
    """
    signatures = F.col("signatures")
    # Two hashes with different seeds stand for a set.
    identity = {"high": F.xxhash64(signatures), "low": F.xxhash64(F.lit(1), signatures)}
    rows = materialize(
        pack_documents(signed, row=F.monotonically_increasing_id(), **identity)
    )
    firsts = (F.min("row").alias("node"), F.min("document.doc_id").alias("id"))
    distinct = materialize(rows.groupBy(*identity).agg(*firsts))
    sets = rows.select(
        F.col("row").alias("node"), F.col("document.signatures").alias("elements")
    )
    sets = sets.join(broadcast_if_small(distinct.select("node")), "node", "left_semi")

    linked = distinct.join(find_jaccard_components(sets, threshold), "node", "left")
    rooted = linked.withColumn("root", F.coalesce("root", "node"))
    classes = skew_join(
        rooted, rooted.groupBy("root").agg(F.min("id").alias("class_id")), ["root"]
    )
    classified = skew_join(rows, classes.select(*identity, "class_id"), list(identity))
    return classified.select(
        F.col("document").withField("class_id", F.col("class_id")).alias("row")
    ).select("row.*")


def fingerprint_documents(
    docs: DataFrame, chain_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Every row's `doc_id`, its `spot_signatures` as `signatures`, and its `class_id` among its near copies.

    Null, empty and wordless texts form one class, and repeated rows share theirs. A similarity exactly at the
    threshold links. Other columns are ignored.
    """
    signed = docs.select(
        "doc_id", spot_signatures(F.col("text"), chain_words).alias("signatures")
    )
    return with_signature_classes(signed, threshold)
