"""Tests for threshold-based quality rules. Low-quality texts are synthetic."""

import re
from collections import Counter
from random import Random

from tests.comparing import assert_rows, collect_records, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from trendlake.llm.quality_rules import (
    QualityRule,
    drop_low_quality,
    build_quality_report,
)
from trendlake.llm.runs import quality_verdicts, read_table


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("x " * count for count in range(11)),
        "ab c d e f g h i a bc d e f g h i",
    ]
    texts += [
        "".join(
            rng.choices(["a ", "🎉 ", "a\n", "<&>\t", "\r\n"], [9, 5, 2, 1, 1], k=90)
        )
        for _ in range(80)
    ]
    report_df = build_quality_report(make_documents_df(spark, texts))
    assert_rows(
        report_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text(1, 80)
    failing_text_by_rule = {
        "too_short": generate_text(1, 19),
        "repeated_passages": f"{clean_text} {generate_text(1, 20)}",
        "word_length": f"{clean_text} {'x' * 900}",
        "symbols": clean_text.replace(" ", "# ", 9),
        "exclamations": clean_text + "!" * 21,
        "few_letters": " ".join([clean_text, *map(str, range(100, 160))]),
        "few_stop_words": " ".join(
            word for word in clean_text.split() if len(word) > 4
        ),
        "stutter": " ".join(f"{word} {word}" for word in clean_text.split()),
        "duplicate_lines": "menu\nhome\n" * 4 + clean_text,
        "bullet_lines": "- " + generate_text(1, 80, 10).replace("\n", "\n - "),
        "ellipsis_lines": generate_text(1, 80, 10).replace("\n", "... \r\n"),
    }
    boundary_texts = [
        generate_text(1, 20),
        clean_text.replace(" ", "# ", 8),
        f"{generate_text(1, 85)} {generate_text(1, 15)}",
    ]
    report_df = build_quality_report(
        make_documents_df(spark, [*failing_text_by_rule.values(), *boundary_texts])
    ).orderBy("doc_id")
    assert collect_rows(report_df.select("broken_rules", "kept")) == [
        *(([name], False) for name in failing_text_by_rule),
        *[([], True)] * 3,
    ]


def test_rules_and_stop_words_are_configurable(spark):
    rules = [
        QualityRule("long", "n_words", high=3),
        QualityRule("foreign", "n_stop_words", low=1),
    ]
    docs_df = make_documents_df(spark, ["Het huis", "the house", "het huis is groot"])
    assert_rows(drop_low_quality(docs_df, rules, ["het"]).select("doc_id"), [(0,)])
    assert drop_low_quality(docs_df, []).count() == 3


def test_edge_case_rows_pass_through_unchanged_or_are_dropped(spark):
    filtered_df = drop_low_quality(make_edge_case_documents_df(spark))
    assert_rows(
        filtered_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in EDGE_CASE_ROWS
            if len(row[1] or "") > 100
        ],
    )
    assert build_quality_report(make_edge_case_documents_df(spark)).count() == len(
        EDGE_CASE_ROWS
    )
    assert collect_rows(build_quality_report(make_documents_df(spark, []))) == []


def test_filter_splits_each_text_once_and_does_not_shuffle(spark, sample_corpus):
    plan = (
        drop_low_quality(read_table(spark, sample_corpus))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1 and not re.search(
        "Join|Aggregate|Python", plan
    )


def test_sample_corpus_verdicts_match_sql_and_labels(
    spark, sample_corpus, assert_matches_statement
):
    verdicts_df = quality_verdicts(spark, sample_corpus)
    assert_matches_statement(verdicts_df, "quality_counts")
    labeled_rows = collect_records(
        verdicts_df.join(read_table(spark, sample_corpus, "labels"), "doc_id")
    )
    assert all(
        row["kept"] == (row["quality"] == 1 and not row["base_failed"])
        for row in labeled_rows
    )
