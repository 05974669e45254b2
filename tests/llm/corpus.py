"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """
    doc row_hash _doc_id id item lines positions rebuilt words size key copy copies kept edits
    block host path pool start ids quality part value a.b
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def prose(seed: object, n_words: int = 120) -> str:
    """Generate random text in lines of twelve words, each ending with a full stop."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_words(text: str, n_edits: int, seed: object) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
):
    """Build a row of the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *, clashing: bool = False
) -> DataFrame:
    """Build a DataFrame of `doc` rows in up to 3 partitions, optionally with `CLASHING_COLUMNS`."""
    df = table(spark, SCHEMA, rows).coalesce(3)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS if clashing)
    )


EDGE_CASE_DOCS = [
    doc(9001, None),
    doc(9002, ""),
    doc(9003, " \t\r\n\x0b\x0c "),
    doc(9004, prose("no group"), None, None),
    doc(9005, prose("long", 30_000)),
    doc(9006, "x" * 20_000),
    doc(9007, "ÉCOLE école İ ΣΑΣ é ́ 😀 a\x1cb\x85c d\x00e <|endoftext|> it's"),
    doc(9008, prose("repeated")),
    doc(9008, prose("repeated")),
    doc(-9009, "one"),
    doc(None, prose("no id")),
    (None, None, None, None, None),
]
