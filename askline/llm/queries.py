"""Queries that run the corpus operators with production settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askline.llm import (
    chat,
    exact_dedup,
    lexical_search,
    line_dedup,
    packing,
    periodic_runs,
    simhash,
)
from askline.llm.katz import KatzModel
from askline.llm.language_id import LanguageIdentifier
from askline.llm.mixing import MixSettings, plan_mix
from askline.llm.personal_data import PII_KINDS, detect_pii_spans
from askline.llm.tokens import default_tokenizer_path, tokenize_into_pieces
from askline.llm.warc_archive import Archive, extract_page_id
from askline.operators.frames import with_columns, select_columns, spread
from askline.sources.tables import read_input
from askline.sources.workspace import new_folder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TRAINING_MIX = MixSettings(weights=(5, 2, 1), total=1.5, max_repeats=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return spread(read_input(spark, data_dir, "documents"), "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and return the metadata of the reconstructed records."""
    archive = Archive.of_pages(
        read_input(spark, data_dir, "pages"), new_folder(spark, "archive")
    )
    index = with_columns(
        archive.index(),
        page_id=extract_page_id("record_id"),
        refers_to=extract_page_id("refers_to"),
    )
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    documents = read_documents(spark, data_dir)
    pieces = tokenize_into_pieces(
        documents,
        default_tokenizer_path(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        with_ids=False,
    )
    return packing.pack_sequences(pieces, SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return with_columns(groups, fingerprint="format_string('%016x', fingerprint)")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the plain spans, followed by a list of all spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = read_documents(spark, data_dir).select(
        "doc_id", detect_pii_spans("text").alias("found")
    )
    return select_columns(
        with_columns(detections, plain="filter(found, span -> NOT span.disguised)"),
        "doc_id",
        **{
            f"n_{kind}": f"BIGINT(size(filter(plain, span -> span.kind = '{kind}')))"
            for kind in PII_KINDS
        },
        base_sha256=f"sha2({format_spans('plain')}, 256)",
        spans=format_spans("found"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 80% of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = KatzModel.fit(documents.filter(~held_out))
    train_tokens = F.lit(model.estimates.tokens).cast("bigint").alias("train_tokens")
    count_columns = ("n_tokens", "n_known", train_tokens)
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    prediction = LanguageIdentifier.fit(documents.filter(~held_out)).predict("text")
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return select_columns(
        predictions, "doc_id", "held_out", lang_pred="guess.lang", score="guess.score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.mark_duplicates(read_input(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that match an earlier line exactly, within two edits or with at least 95% similarity."""
    return line_dedup.dedup_lines(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, along with its source's target."""
    return plan_mix(read_documents(spark, data_dir), TRAINING_MIX).usage()


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, to detect benchmark contamination."""
    return lexical_search.search(
        read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


def collapsed_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic word runs and its text with every run collapsed to one period."""
    return periodic_runs.find_runs(read_documents(spark, data_dir))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans on which loss is computed."""
    return chat.format_conversations(read_input(spark, data_dir, "conversations"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. A null ID belongs to no fold."""
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {of} <=> {fold}")
