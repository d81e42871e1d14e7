"""Test PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re
from collections import Counter

from dutyfree.llm import queries
from dutyfree.llm.pii import find_personal_data, redact
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    edge_case_rows,
    get_executed_plan,
    read_sample_rows,
)


def digits(match):
    return [int(char) for char in re.findall("[0-9]", match)]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, *texts):
    rows = (
        find_personal_data(make_docs_df(spark, enumerate(texts)))
        .select("doc_id", "pii_spans")
        .collect()
    )
    return [[tuple(span) for span in row.pii_spans] for row in sorted(rows)]


def test_core_pii_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0007",
        "(",
        ")",
        "\U0001f600",
        "é",
        "\n",
    ]
    fragments += [
        "1.2.3",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010",
        "30569309025904",
        "٣",
    ]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(1_500)
    ] + edge_case_rows()
    actual = (
        find_personal_data(make_docs_df(spark, rows))
        .select("doc_id", "text", "pii_spans")
        .collect()
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert [
            span[:3] for span in row.pii_spans if span.kind in REFERENCE_RULES
        ] == reference_spans(row.text)
    assert {span.kind for row in actual for span in row.pii_spans} >= set(
        REFERENCE_RULES
    )


def test_long_character_runs_and_many_matches(spark):
    long_run_spans, repeated_ip_spans = collect_pii_spans(
        spark,
        "1 " * 50_000 + "x" * 200_000 + " a@b" + ".c" * 20_000,
        "10.0.0.1 é " * 3_000,
    )
    assert [span[:3] for span in long_run_spans] == [("email", 300_001, 340_004)]
    assert [span[1:3] for span in repeated_ip_spans] == [
        (11 * n, 11 * n + 8) for n in range(3_000)
    ]


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    assert collect_pii_spans(
        spark,
        "GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432",
        "IBAN DE89370400440532013000.",
        "ssn 123-45-6789, not 666-45-6789",
        "part 123-45-6789 and 123456780",
        "routing 123456780 or 123456781",
        "version 1.2.3.4",
        "1.2.3.4 is the server",
    ) == [
        [("iban", 0, 27, 0.8)],
        [("iban", 5, 27, 1.0)],
        [("ssn", 4, 15, 0.75)],
        [],
        [("routing", 8, 17, 0.65)],
        [("ip", 8, 15, 0.5)],
        [("ip", 0, 7, 1.0)],
    ]


def test_redaction_merges_overlaps_and_keeps_nulls(spark):
    docs_df = make_docs_df(
        spark, enumerate(["é me@10.0.0.1.example, 10.0.0.2!", "clean", "", None])
    )
    texts = dict(redact(find_personal_data(docs_df)).select("doc_id", "text").collect())
    assert texts == {0: "é <email>, <ip>!", 1: "clean", 2: "", 3: None}


def test_context_keyword_applies_across_matches_only_within_window(spark):
    assert collect_pii_spans(
        spark,
        "ssn 123-45-6789 and 234-56-7890",
        "card no. 12: 4111111111111111",
        f"ssn{' ' * 37}123-45-6789",
        f"ssn{' ' * 38}123-45-6789",
    ) == [
        [("ssn", 4, 15, 0.75), ("ssn", 20, 31, 0.75)],
        [("card", 13, 29, 1.0)],
        [("ssn", 40, 51, 0.75)],
        [],
    ]


def test_redacts_long_text_with_many_spans(spark):
    line = "\U0001f600 a.1.2.3.4.b.5.6.7.8x@c.example é 10.0.0.1+1 555 010 0199\n"
    repeats = 20_000
    (row,) = (
        redact(find_personal_data(make_docs_df(spark, [(1, line * repeats)])))
        .select("text")
        .collect()
    )
    assert row.text.splitlines() == ["\U0001f600 <email> é <ip><phone>"] * repeats


def test_empty_input(spark):
    assert collect_pii_spans(spark) == []


def test_report_matches_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        kind_counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            doc_id,
            *(kind_counts[kind] for kind in REFERENCE_RULES),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    report_df = queries.personal_data(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
    assert collect_row_counts(report_df.select(report_df.columns[:6])) == Counter(
        build_expected_row(*row) for row in read_sample_rows(sample_dir)
    )
