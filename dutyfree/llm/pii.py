"""Detect and redact PII using regex matching, checksum validation and context-word scoring.

All logic uses built-in row-level expressions, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.llm.words import text_string

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
_PREFIX_SUM_BLOCK_SIZE = 256
_CHUNK_CHARS = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _extract_digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit("[0-9]"), 0).cast("array<int>")


def is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _let(
        F.reverse(_extract_digits(match)),
        lambda digits: F.size(digits).between(14, 19)
        & (_total(F.transform(digits, luhn_value)) % 10 == 0),
    )


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 alphanumeric characters and a valid mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    chars = F.regexp_extract_all(
        F.regexp_replace(match, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    values = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.size(chars).between(15, 34) & (
        F.aggregate(values, F.lit(0), update_remainder) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Validate the ABA checksum: the digit sum with repeating weights 3, 7, 1 must be divisible by 10."""
    return (
        _total(
            F.transform(
                _extract_digits(match),
                lambda digit, index: digit * F.lit([3, 7, 1])[index % 3],
            )
        )
        % 10
        == 0
    )


def is_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    return F.size(_extract_digits(match)).between(10, 15)


def is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    A `pattern` match that passes the `confirm` validator gets the base `score`, boosted if a context word
    from `cues` is nearby. Texts that do not contain the substring `needs` are skipped.
    """

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull
    needs: str = ""


_PHONE_CONTEXT_WORDS = ("call", "fax", "mobile", "phone", "tel", "telephone")
# Possessive quantifiers avoid stack overflows on long runs, and lookbehinds avoid retrying a run at every character.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("address", "host", "ip", "server"),
        is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "payment", "visa"),
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        is_phone_number,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,3})?)(?!\w)",
        0.8,
        ("account", "bank", "iban", "transfer"),
        is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("social", "ssn"),
        is_issued_ssn,
        "-",
    ),
    Recognizer(
        "routing",
        r"[0-9](?<!\w.)[0-9]{8}(?!\w)",
        0.3,
        ("aba", "bank", "routing"),
        is_routing_number,
    ),
)


def _running_totals(numbers: Column, initial: Column) -> Column:
    """Return `initial` followed by the running total after each element. The cost is quadratic in the array length."""
    return F.aggregate(
        numbers,
        F.array(initial).cast("array<int>"),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def _offsets(lengths: Column) -> Column:
    """Return the exclusive prefix sums of a non-empty array, computed in blocks to keep long arrays cheap."""

    def compute_block_offsets(blocks: Column) -> Column:
        starts = F.slice(
            _running_totals(F.transform(blocks, _total), F.lit(0)), 1, F.size(blocks)
        )
        return F.zip_with(
            blocks,
            starts,
            lambda block, start: F.slice(
                _running_totals(block, start), 1, F.size(block)
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    return F.flatten(_let(_let(lengths, split_into_blocks), compute_block_offsets))


def _split_into_chunks(text: Column) -> Column:
    """Split text into fixed-size chunks, because Spark scans a string from the start to reach an offset."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Return code points [start, end) from `_split_into_chunks` output. The cost depends only on the substring length."""
    chunk_indices = F.sequence(
        (start / _CHUNK_CHARS).cast("int"), (end / _CHUNK_CHARS).cast("int")
    )
    joined_chunks = F.array_join(
        F.transform(chunk_indices, lambda index: F.get(chunks, index)), ""
    )
    return F.substring(joined_chunks, start % _CHUNK_CHARS + 1, end - start)


def _extract_context(chunks: Column, span: Column) -> Column:
    left_context = _chunked_substring(
        chunks, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]
    )
    return F.concat_ws(
        " ",
        left_context,
        _chunked_substring(chunks, span["end"], span["end"] + CONTEXT_CHARS),
    )


def _score(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjusted_score = (
        recognizer.score
        + CONTEXT_BONUS * contains_any(recognizer.cues)
        - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.least(F.round(adjusted_score, 2), F.lit(1.0))


def _scored_spans(
    text: Column, spans: Column, recognizers: Sequence[Recognizer]
) -> Column:
    """Return (kind, start, end, score) for each validated span, scored using the context on both sides."""

    def score_span(span: Column, context: Column) -> Column:
        scores = (
            F.when(span["rank"] == rank, _score(recognizer, context))
            for rank, recognizer in enumerate(recognizers)
        )
        span_fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(*span_fields, F.coalesce(*scores).alias("score"))

    def score_all_spans(chunks: Column) -> Column:
        return F.transform(
            spans,
            lambda span: _let(
                _extract_context(chunks, span),
                lambda context: score_span(span, context),
            ),
        )

    return _let(F.when(F.size(spans) > 0, _split_into_chunks(text)), score_all_spans)


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the spans of valid matches, deriving offsets from the lengths of the alternating gaps and matches."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(offset: Column, index: Column) -> Column:
            match = matches[index]
            start = offset + F.length(gaps[index])
            span = F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                (start + F.length(match)).alias("end"),
                F.lit(recognizer.kind).alias("kind"),
            )
            return F.when(recognizer.confirm(match), span)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(F.transform(_offsets(segment_lengths), build_span))

    def to_spans(matches: Column) -> Column:
        spans = _let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    candidate_matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return _let(F.when(text.contains(recognizer.needs), candidate_matches), to_spans)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `pii_spans`, with the (kind, start, end, score) of every validated match scoring at least `min_score`.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then by
    recognizer order. Spans of the same kind are leftmost, non-overlapping matches; a match that fails
    validation is not retried on a shorter substring. The default threshold keeps every validated email,
    IP address, card, phone number and IBAN, while social security and routing numbers need a context
    word within `CONTEXT_CHARS`.

    Each row, including duplicates, is scanned independently and in full. Null or empty text has no spans.
    """
    validated_spans = [
        _find_validated_spans(text_string(), recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    ]
    scored_spans = _let(
        F.sort_array(F.concat(*validated_spans)),
        lambda spans: _scored_spans(text_string(), spans, recognizers),
    )
    return docs.withColumn(
        "pii_spans", F.filter(scored_spans, lambda span: span["score"] >= min_score)
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `pii_spans` in `text` with tags such as <email>. Overlapping spans use the first span's tag.

    The cost is linear in the text length, regardless of the number of spans. Null text stays null.
    """
    text, spans = F.col("text"), F.col("pii_spans")

    def replace_spans(chunks: Column, ends: Column) -> Column:
        def replace_span(span: Column, index: Column) -> Column:
            # A span overlaps none of the n preceding spans if and only if the n smallest ends are <= its start.
            gap = _chunked_substring(chunks, ends[index], span["start"])
            return F.when(
                span["start"] >= ends[index],
                F.concat(gap, F.lit("<"), span["kind"], F.lit(">")),
            )

        return F.concat(
            F.array_join(F.transform(spans, replace_span), ""),
            F.substr(text, F.element_at(ends, -1) + 1),
        )

    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    redacted = _let(
        _split_into_chunks(text),
        lambda chunks: _let(sorted_ends, lambda ends: replace_spans(chunks, ends)),
    )
    return docs.withColumn("text", F.when(F.size(spans) > 0, redacted).otherwise(text))
