"""Boilerplate removal based on text repeated across the pages of one host.

Repetition alone would also flag a passage quoted by two articles, so repeated text is boilerplate if it appears on most
pages or fills a layout slot that contains mostly repeated text. Boilerplate that repetition cannot detect, such as
reader comments or anything on a single-page host, is identified by its markup or its position outside the article.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import compress, groupby, repeat
from typing import NamedTuple

import numpy as np

from trendlake.llm.html_blocks import Block
from trendlake.llm.page_stream import PageStream, SubstringPageCounts

# Minimum number of distinct pages for a substring to count as repeated, regardless of host size.
REPEAT_PAGES = 2
# Word counts aggregated for each slot of a host's layout.
SLOT_COUNTS = ("words", "repeated", "sitewide", "own_prose")
SlotStats = Mapping[int, Mapping[str, int]]

# Minimum fraction of repeated words for a block or slot to count as repeated.
_DOMINANT_FRACTION = 0.7
# Minimum fraction and number of pages for a repeat to be sitewide. Overriding explicit article markup requires more
# pages, since a few articles can share a passage by chance.
_SITEWIDE_SHARE = 0.7
_SITEWIDE_PAGES = 3
_SITEWIDE_ARTICLES = 6
# Sitewide runs of at least this many words are removed even from retained blocks.
_LONG_RUN_WORDS = 8
# Minimum number of consecutive link blocks to treat as a menu.
_MIN_MENU_LINKS = 3


class _BlockStats(NamedTuple):
    block: Block
    words: int
    repeated: int
    sitewide: int
    is_sitewide: np.ndarray


def _compute_block_stats(
    pages: Sequence[Sequence[Block]], page_counts: np.ndarray, num_host_pages: int
) -> list[list[_BlockStats]]:
    """Count the repeated and sitewide words in each block, given the per-word `page_counts`."""
    if not pages:
        return []
    blocks = [block for page in pages for block in page]
    word_counts = [block.text.count(" ") + 1 for block in blocks]
    starts = np.cumsum(word_counts) - word_counts
    min_pages = np.repeat(
        [_SITEWIDE_ARTICLES if block.declared else _SITEWIDE_PAGES for block in blocks],
        word_counts,
    )
    is_sitewide = page_counts >= np.maximum(min_pages, _SITEWIDE_SHARE * num_host_pages)
    repeated, sitewide = (
        np.add.reduceat(mask, starts).tolist()
        for mask in (page_counts > 1, is_sitewide)
    )
    sitewide_masks = (
        is_sitewide[start : start + size]
        for start, size in zip(starts.tolist(), word_counts)
    )
    block_stats = map(
        _BlockStats, blocks, word_counts, repeated, sitewide, sitewide_masks
    )
    return [[next(block_stats) for _ in page] for page in pages]


def _strip_long_sitewide_runs(stats: _BlockStats) -> str:
    if stats.sitewide < _LONG_RUN_WORDS:
        return stats.block.text
    flagged_words = zip(stats.is_sitewide.tolist(), stats.block.text.split(" "))
    runs = (
        (sitewide, [word for _, word in run])
        for sitewide, run in groupby(flagged_words, key=lambda pair: pair[0])
    )
    return " ".join(
        word
        for sitewide, run in runs
        if not sitewide or len(run) < _LONG_RUN_WORDS
        for word in run
    )


def _find_article_blocks(
    page: Sequence[_BlockStats], slot_stats: SlotStats
) -> tuple[Sequence[_BlockStats], int]:
    """Return a page's article blocks and its body slot, the slot with the most non-repeated prose across pages.

    Uses the region marked up as the article, unless it is only a teaser. Otherwise the article spans from its
    headline to the last block of its body.
    """

    def get_slot_score(stats: _BlockStats) -> tuple[int, int]:
        return (
            slot_stats[stats.block.slot]["own_prose"],
            slot_stats[stats.block.slot]["words"],
        )

    best_overall = max(page, key=get_slot_score)
    for level in (2, 1):
        declared = [stats for stats in page if stats.block.declared >= level]
        if (
            declared
            and 4
            * get_slot_score(best_declared := max(declared, key=get_slot_score))[1]
            >= get_slot_score(best_overall)[1]
        ):
            untitled = not any(stats.block.headline for stats in declared)
            article = [
                stats
                for stats in page
                if stats.block.declared >= level or (untitled and stats.block.headline)
            ]
            return article, best_declared.block.slot
    slot_indices = [
        i for i, stats in enumerate(page) if stats.block.slot == best_overall.block.slot
    ]
    body_indices = [
        i for i in slot_indices if not page[i].block.mostly_links
    ] or slot_indices
    start = max(
        (i for i in range(body_indices[0] + 1) if page[i].block.headline),
        default=body_indices[0],
    )
    return page[start : body_indices[-1] + 1], best_overall.block.slot


def _filter_content_blocks(page: Sequence[_BlockStats]) -> list[_BlockStats]:
    """Drop link menus and blocks whose markup identifies them as boilerplate.

    Boilerplate markers that enclose a titled article, such as a wrapper named "content-and-sidebar", are ignored.
    """
    headlines = [stats.block for stats in page if stats.block.headline]
    all_marked = all(stats.block.furniture for stats in page)
    baseline = min(
        (
            headline.furniture
            for headline in headlines
            if headline.declared or all_marked
        ),
        default=0,
    )
    runs = (
        (is_link_run, list(run))
        for is_link_run, run in groupby(
            page, key=lambda stats: stats.block.mostly_links
        )
    )
    non_menu = (
        stats
        for is_link_run, run in runs
        if not is_link_run or len(run) < _MIN_MENU_LINKS
        for stats in run
    )
    return [stats for stats in non_menu if stats.block.furniture <= baseline]


def _extract_page_text(page: Sequence[_BlockStats], slot_stats: SlotStats) -> str:
    content_blocks = _filter_content_blocks(page)
    if not content_blocks:
        return ""
    article, body_slot = _find_article_blocks(content_blocks, slot_stats)
    # If the body itself is mostly sitewide, the pages are versions of one article and repetition is no useful signal.
    if (
        slot_stats[body_slot]["sitewide"]
        >= _DOMINANT_FRACTION * slot_stats[body_slot]["words"]
    ):
        return " ".join(stats.block.text for stats in article)

    def is_mostly_repeated(slot: int) -> bool:
        return (
            slot_stats[slot]["repeated"]
            >= _DOMINANT_FRACTION * slot_stats[slot]["words"]
        )

    def is_boilerplate(stats: _BlockStats) -> bool:
        is_template_slot = is_mostly_repeated(
            stats.block.slot
        ) and not is_mostly_repeated(body_slot)
        in_template = (
            is_template_slot and stats.repeated >= _DOMINANT_FRACTION * stats.words
        )
        is_link_list = stats.block.mostly_links and stats.block.slot != body_slot
        return (
            stats.sitewide >= _DOMINANT_FRACTION * stats.words
            or in_template
            or is_link_list
        )

    return " ".join(
        _strip_long_sitewide_runs(stats)
        for stats in article
        if not is_boilerplate(stats)
    )


class PageGroup:
    """Some or all pages of one host, deduplicated by visible text.

    Args:
        count_mask: Whether each page contributes to the host's counts. False for duplicates of another group's pages.
    """

    def __init__(
        self,
        pages: Iterable[Sequence[Block]],
        count_mask: Iterable[bool],
        min_repeat: int,
    ):
        self._pages = [tuple(page) for page in pages]
        counted_pages = dict.fromkeys(filter(None, compress(self._pages, count_mask)))
        self._counted = len(counted_pages)
        self._distinct = list(counted_pages | dict.fromkeys(filter(None, self._pages)))
        self._stream = PageStream(self._distinct, min_repeat)

    def hashes(self) -> np.ndarray:
        """Return the hashes of all `substrings`, in the same order, without computing page counts."""
        return self._stream.hashes()

    def substrings(self, min_pages: int = 0) -> SubstringPageCounts:
        """Return the substrings of any page that appear on at least `min_pages` counted pages, with those counts."""
        return self._stream.substrings(self._counted, min_pages)

    def slot_totals(self, repeats: SubstringPageCounts) -> SlotStats:
        """Aggregate `SLOT_COUNTS` over the counted pages, given the host's repeats. Includes every page's slots."""
        totals = defaultdict(Counter)
        for page in self._measured(repeats)[: self._counted]:
            for block, words, repeated, sitewide, _ in page:
                counts = totals[block.slot]
                counts["words"] += words
                counts["repeated"] += repeated
                counts["sitewide"] += sitewide
                counts["own_prose"] += 0 if block.mostly_links else words - repeated
        return {
            block.slot: totals[block.slot] for page in self._distinct for block in page
        }

    def main_texts(
        self, repeats: SubstringPageCounts, slot_stats: SlotStats
    ) -> list[tuple[str, int]]:
        """Return each page's main text and the number of visible words on the page covered by the host's repeats."""
        results = {
            blocks: (
                _extract_page_text(page, slot_stats),
                sum(stats.repeated for stats in page),
            )
            for blocks, page in zip(self._distinct, self._measured(repeats))
        }
        return [results.get(page, ("", 0)) for page in self._pages]

    def _measured(self, repeats: SubstringPageCounts) -> list[list[_BlockStats]]:
        return _compute_block_stats(
            self._distinct, self._stream.word_spread(repeats), repeats.pages.max()
        )


def main_texts(
    pages: Iterable[Sequence[Block]], min_repeat: int
) -> list[tuple[str, int]]:
    """Run `PageGroup.main_texts`, treating `pages` as the host's complete set of pages."""
    group = PageGroup(pages, repeat(True), min_repeat)
    repeats = group.substrings(REPEAT_PAGES)
    return group.main_texts(repeats, group.slot_totals(repeats))
