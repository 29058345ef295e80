"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of the documents table and drop any
others. Every stage returns an empty DataFrame for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR WORK_DIR``. Rerun the same command to resume after a failure.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.llm.language import identify_language, train_language_model
from viewmill.llm.packing import (
    first_line_prompt,
    pack_examples,
    build_padded_sequences,
)
from viewmill.llm.pii.detection import find_personal_data, train_span_classifier
from viewmill.llm.repeats import remove_duplicate_substrings
from viewmill.llm.simhash import drop_near_duplicates
from viewmill.llm.stages import run_stages
from viewmill.llm.tables import (
    DOCUMENT_COLUMNS,
    WORD_TOKENIZER,
    publish,
    tokenizer_file,
)
from viewmill.llm.word_tokenizer import read_tokenizer_definition
from viewmill.paths import SharedPath
from viewmill.session import build_session
from viewmill.sinks.tables import has_snapshot, read_snapshot

# A document must be predominantly in one language.
MIN_LANGUAGE_SCORE = 0.5

_NON_TEXT_COLUMNS = [name for name in DOCUMENT_COLUMNS if name != "text"]


def _with_text(df: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    n_chars = F.when(is_changed, F.length(text).cast("long")).otherwise(
        F.col("n_chars")
    )
    return df.withColumns({"text": text, "n_chars": n_chars}).select(*DOCUMENT_COLUMNS)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to documents with a dominant language, using a model trained on the labelled documents.

    Rows whose text is null or has no letters are dropped; a null ``lang`` alone does not drop a row. If no document
    is labelled, there are no languages to score against, so every document containing a letter is kept.
    """
    model = train_language_model(docs)
    scored_df = identify_language(docs, model, keep=DOCUMENT_COLUMNS)
    is_accepted = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else F.col("text").rlike(r"\p{L}")
    )
    return scored_df.filter(is_accepted).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash group. Duplicate rows and empty texts are also deduplicated."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings of at least 200 bytes, and drop documents this leaves blank.

    Texts with nothing to remove pass through unchanged, including null and empty ones.
    """
    flagged_df = docs.select(
        *DOCUMENT_COLUMNS, F.col("text").isNotNull().alias("has_text")
    )
    deduplicated_df = remove_duplicate_substrings(
        flagged_df, min_bytes=200, keep=[*_NON_TEXT_COLUMNS, "has_text"]
    )
    is_changed = F.size("removed") > 0
    filtered_df = deduplicated_df.filter(~is_changed | F.col("kept_text").rlike(r"\S"))
    return _with_text(
        filtered_df, F.when(F.col("has_text"), F.col("kept_text")), is_changed
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null texts stay null."""
    redacted_df = find_personal_data(
        docs, train_span_classifier(docs), redacted=True, keep=_NON_TEXT_COLUMNS
    )
    return _with_text(redacted_df, F.col("redacted"), F.size("spans") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the ``pack_examples`` pieces with their token ids."""
    pieces_df = pack_examples(
        docs, tokenizer_file(WORD_TOKENIZER), prompts=first_line_prompt(F.col("text"))
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents table. Each reads the previous stage's Parquet output from shared storage.

    If ``work_dir`` is set, stage outputs are persisted there and reruns skip completed stages.
    """
    return run_stages(spark, sf_dir, STAGES, work_dir)


def write_sequences(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Run the stages and publish one padded row per training sequence to the ``sequences`` subdirectory."""
    # Fail fast on a missing vocabulary, which would otherwise only surface in the final packing stage.
    read_tokenizer_definition(tokenizer_file(WORD_TOKENIZER))
    pieces_df = run(spark, data_dir, work_dir)
    out_dir = SharedPath(spark, work_dir) / "sequences"
    return (
        read_snapshot(spark, str(out_dir))
        if has_snapshot(out_dir)
        else publish(build_padded_sequences(pieces_df), out_dir)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work_dir", help="a folder for the output of each stage and for the sequences"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewmill").setLevel(logging.INFO)
    write_sequences(build_session("corpus pipeline"), args.data_dir, args.work_dir)


if __name__ == "__main__":
    main()
