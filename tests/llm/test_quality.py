from __future__ import annotations

import re
from collections import Counter

from filmstrata.llm.quality import (
    QualityThresholds,
    evaluate_documents,
    filter_by_quality,
)
from tests.llm.texts import (
    documents,
    read_table_rows,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def reference_metrics(text: str | None) -> tuple:
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    )


def line(seed: object, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def test_metrics_match_reference_on_sample_and_edge_case_rows(spark):
    phrase = random_words("half", 15)
    records = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(scale="sf0.001")
    ]
    records += [
        *edge_case_rows(),
        (300, "a a a a\n \n \nb\nb\r\nb #|"),
        (301, "ab c d a bc d"),
        (302, line(0, 49)),
        (303, line(1, 50)),
        (304, " ".join([*phrase, *random_words(2, 30), *phrase])),
        (305, " ".join([*phrase, *random_words(3, 29), *phrase])),
    ]
    results = evaluate_documents(
        with_conflicting_columns(documents(spark, records))
    ).collect()
    expected = Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text, *_ in records
    )
    assert Counter(tuple(row[:7]) for row in results) == expected
    assert all(
        row.kept == (not row.base_failed and not row.depleted) for row in results
    )
    assert {row.doc_id for row in results if row.kept} & set(range(300, 306)) == {
        303,
        304,
    }


def test_removes_boilerplate_per_host_and_drops_depleted_documents(spark):
    def make_footer(n: int) -> str:
        return ["Page {} of  the site", " page\t{} OF the site\r"][n % 2].format(n * 7)

    terms = line("terms", 70)
    records = [
        *[(n, f"{line(n, 60)}\n\n{make_footer(n)}", None) for n in range(5)],
        *[(10 + n, f"{line(n, 60)}\n{make_footer(n)}", "rarer") for n in range(4)],
        *[(20 + n, f"{terms}\n{line(n, 68 + n)}", "legal") for n in range(5)],
        *[(30 + n, line("copied", 60), "mirror") for n in range(9)],
    ]
    docs = with_conflicting_columns(documents(spark, [*records, records[0]]))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = [(n, f"{line(n, 60)}\n") for n in (0, 0, 1, 2, 3, 4)]
    expected += [(20 + n, line(n, 68 + n)) for n in (2, 3, 4)]
    expected += [row[:2] for row in records if row[2] in ("rarer", "mirror")]
    actual = rows(filtered_df.select("doc_id", "text", "n_chars"))
    assert sorted(actual) == sorted(
        (doc_id, text, len(text)) for doc_id, text in expected
    )


def test_large_host_keeps_repeated_lines_up_to_relative_or_absolute_threshold(spark):
    records = [
        (n, line(n, 50) + "\nsix times" * (n < 6) + "\nseven" * (n < 7))
        for n in range(60)
    ]
    for thresholds in (
        QualityThresholds(host_share=0.1),
        QualityThresholds(host_share=0.5, many_documents=6),
    ):
        evaluated_df = evaluate_documents(documents(spark, records), limits=thresholds)
        assert rows(
            evaluated_df.groupBy().sum("n_removed_lines", "n_removed_words")
        ) == [(7, 7)]
