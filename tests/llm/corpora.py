"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row doc key size score count range offset position shard slot kept removed spans content line"
    " host pos col words length chunk pool tokens cluster fingerprint component_id lang_pred"
    " quality _key a.b"
).split()

SYLLABLES = {
    "en": "th ing er sh ou wh ea ly".split(),
    "de": "sch ung er ein ü keit ge tz".split(),
    "fr": "eau é ou ment ç que ai è".split(),
    "es": "ción ñ que os ll ado í rr".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document_rows(
    texts: Iterable[str | None], lang: str = "en", source: str = "web"
) -> list[tuple]:
    return [
        (n, text, lang, source, text and len(text) or 0) for n, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Cover nulls in each column, empty and very long texts, and duplicate texts, rows and IDs."""
    rng = random.Random(5)
    shared_text = generate_text(rng, 70)
    long_text = "\n".join(generate_text(rng, 40) for _ in range(2500))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "x",
        "Two Words",
        "12 + 34 = 46 !!",
        "\x00\x1c\x85\xa0\u2003\u3000 İß \N{GRINNING FACE}" * 9,
        "a" * 3000,
        "echo " * 400,
        "same\n\nsame\n same\n \n \nsame\r\n<#*$%&|>",
        shared_text,
        shared_text,
        shared_text.upper(),
        f"é{shared_text}é",
        f"è{shared_text}è\n{generate_text(rng, 60, 'fr')}",
        long_text,
        long_text[300_000:300_400],
    ]
    rows = make_document_rows(texts)
    duplicate_row = (100, generate_text(rng, 80), "en", "web", 0)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (101, generate_text(rng, 80), None, None, None),
        (101, generate_text(rng, 80, "de"), "de", "blog", 0),
        (-7, generate_text(rng, 60), "en", "", 0),
        (2**62, shared_text, "en", "web", 0),
        (None, shared_text, "en", "web", 0),
        (None, None, None, None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
