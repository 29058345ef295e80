"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}

SYLLABLES = {
    "en": "th he in er an re on ing ed ly wh sh".split(),
    "de": "sch ein ung ch ge ver keit ü ß pf tz ä".split(),
    "es": "ción que os ar ll ñ ez ado mente ue ó ja".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щ".split(),
}

# Column names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "score",
    "Kept",
    "ids",
    "spans",
    "start",
    "rank",
    "row",
    "group",
    "count",
    "leader",
    "c0",
    "a.b`c",
]


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows covering nulls, blanks, duplicates and one long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "x"),
        (5, generate_text(5)),
        (5, generate_text(5)),
        (6, generate_text(6)),
        (6, generate_text(60, lang="de")),
        (None, generate_text(7, lang="ru")),
        (None, None),
        (-(2**63), "Ünḯcode \x00 \x1c\x85\xa0 İ 日本語 🙂 it's <|endoftext|>"),
        (2**63 - 1, generate_text(8, 30_000)),
    ]


def make_document_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Expand ``(doc_id, text[, lang])`` tuples into rows matching the documents schema."""
    return [
        (doc_id, text, *(lang or [None]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, make_document_rows(rows), SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_table(folder: Path, name: str, rows: Iterable[Sequence]) -> str:
    rows = make_document_rows(rows) if name == "documents" else rows
    pyarrow.parquet.write_table(
        create_arrow_table(rows, StructType.fromDDL(SCHEMAS[name])),
        folder / f"{name}.parquet",
    )
    return str(folder)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pyarrow.parquet.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
