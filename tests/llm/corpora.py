"""Small test corpora of synthetic text."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "text_no",
    "block",
    "shard",
    "slot",
    "score",
    "size",
    "count",
    "kept",
    "found",
    "a.b",
]
SYLLABLES = {
    "en": ["th", "the", "ing", "er", "sh", "ly", "wh", "ea"],
    "de": ["sch", "ung", "keit", "pf", "tz", "ü", "ein", "ach"],
    "es": ["ción", "ñ", "ado", "os", "ll", "rr", "ja", "í"],
    "ru": ["ст", "но", "ова", "ени", "пр", "ый", "ка", "щ"],
}
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, short and very long texts, exact and near duplicates, duplicate IDs and a shared passage."""
    base_text = generate_text(1, 120, "de")
    shared_passage = generate_text(2, 45, "es")
    long_text = generate_text(3, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "One",
        "a b c d",
        "a  b\nc\x0bd",
        "a b c d e",
        "\x00 \U0001f600 x",
    ]
    texts += [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n"),
        *(apply_random_edits(base_text, seed, seed % 6) for seed in range(24)),
    ]
    texts += [
        f"{generate_text(100 + n, n)} {shared_passage} {generate_text(200 + n, n % 7)}"
        for n in range(30)
    ]
    texts += [
        long_text,
        long_text[5_000:5_400],
        "a" * 3_000,
        "a" * 70,
        "ha " * 400,
        "ho " * 35,
        "he " * 36,
        "x y z " * 13,
    ]
    texts += [
        f"{generate_text(4, 40)} and then {generate_text(4, 40)}",
        *(generate_text(300 + n, 5 * n) for n in range(20)),
    ]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts, start=-3))
    rows += [
        (None, shared_passage),
        (None, generate_text(5, 50)),
        (None, generate_text(5, 60)),
        (None, None),
        (2**40, generate_text(6, 50)),
    ]
    rows += [
        (500, generate_text(7, 50)),
        (500, generate_text(7, 50)),
        (501, generate_text(8, 50)),
        (501, generate_text(8, 90)),
        (502, generate_text(8, 70)),
    ]
    random.Random(0).shuffle(rows)
    return rows


def make_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text, lang, source) plus CONFLICTING_COLUMNS. Omitted trailing fields are null."""
    return spark.createDataFrame(make_arrow_table(rows)).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def read_sample_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
