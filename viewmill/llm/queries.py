"""Queries that run each operator on its full table with production settings, given a session and a data directory.

Results are summaries that are cheap to store and compare across runs. Call the operators directly for full output.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.llm.bpe import Vocabulary, encode_texts
from viewmill.llm.capture_index import find_captures, write_index
from viewmill.llm.language import identify_language, train_language_model
from viewmill.llm.neighbours import build_index, search
from viewmill.llm.packing import first_line_prompt, pack_examples
from viewmill.llm.pii.detection import find_personal_data, train_span_classifier
from viewmill.llm.pii.spans import BASE_KINDS
from viewmill.llm.quality import BASE_RULES, evaluate_quality
from viewmill.llm.repeats import remove_duplicate_substrings
from viewmill.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from viewmill.llm.simhash import near_duplicate_groups
from viewmill.llm.tables import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    read_documents,
    read_repartitioned,
    read_table,
    tokenizer_file,
)
from viewmill.llm.warc import read_captures, write_archives
from viewmill.llm.words import ID_BYTES
from viewmill.scratch import output_folder

NUM_SHARDS = 24


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, using first lines as prompts, and return one row per chunk."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    chunks = pack_examples(
        read_documents(spark, data_dir),
        tokenizer_path,
        prompts=first_line_prompt(F.col("text")),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and summarize the removed and remaining bytes per document."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rule cascade and return each document's main metrics and pass/fail result."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_docs = evaluate_quality(read_documents(spark, data_dir), report=metrics)
    base_failed = reduce(
        or_, (rule.rejects(*map(F.col, rule.measures)) for rule in BASE_RULES)
    )
    return evaluated_docs.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return encode_texts(
        read_documents(spark, data_dir), vocabulary, decode=True
    ).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter out of training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model, keep=["doc_id", "held_out"])


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document by id to one of 24 shards in three regions, and report its shard if a 25th were added."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = F.length(content).cast("long") + 8
    checksum = F.crc32(content)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    new_shard = shard_for_key(F.col("doc_id"), build_uniform_layout(NUM_SHARDS + 1))
    return assign_shards(docs, build_uniform_layout(NUM_SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with a capture index, then look up each page and read it back."""
    pages = read_repartitioned(spark, data_dir, "pages", "page_id")
    root = output_folder(spark, archive_dir, "web-archive")
    archives_path = str(root / "archives")
    index_path = str(root / "index")
    write_index(write_archives(pages, archives_path), index_path)
    records = read_captures(
        find_captures(pages, index_path, match="page"), archives_path
    )
    size = F.length("payload").cast("long").alias("payload_bytes")
    return records.select("page_id", size, "payload_digest", "record_type", "refers_to")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_spans(kind: str, spans: Column) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count those matched by the fixed base patterns."""
    docs = read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id",
        *(_count_spans(kind, base_spans) for kind in BASE_KINDS),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
