"""Named queries over a folder of corpus tables: `documents`, `labels`, `benchmark` and `conversations`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm import (
    context_trees,
    decontamination,
    language,
    packing,
    personal_data,
    quality,
    quotations,
    secret_scan,
    simhash,
    toxicity,
    unigrams,
)
from flightloom.llm.documents import join_on_document_key, read_corpus_table
from flightloom.llm.vocabularies import RankVocabulary, TextEncoder, get_vocabulary_path

SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    verdicts = quality.evaluate_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and language shares, using profiles trained on 4/5 of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(0, of=5)
    identified = language.identify_languages(
        docs, language.train_language_profiles(docs.filter(~held_out))
    )
    shares = F.transform(
        "languages",
        lambda entry: F.format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return identified.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(shares, ",").alias("languages"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and context tree models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(2, of=7)
    unigram_model = unigrams.fit_unigram_model(docs.filter(~held_out))
    baseline = unigrams.compute_unigram_scores(docs, unigram_model).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = context_trees.score_texts(
        docs, context_trees.train_context_tree(docs.filter(~held_out), fold_case=True)
    )
    return join_on_document_key(scores, baseline).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.total).cast("long").alias("train_tokens"),
        "base_score",
        F.col("log10_probability").alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's credential and random-string spans, with counts and a digest of the pattern matches."""
    vocabulary = RankVocabulary(
        get_vocabulary_path(SECRET_VOCABULARY, tokenizer_dir).read_bytes()
    )
    scanned_docs = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir), vocabulary
    )
    return _build_span_report(
        scanned_docs,
        secret_scan.PATTERN_KINDS,
        secret_scan.KINDS,
        order=("start", "kind_no"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with quoted text removed, its position in reply order, and its chat-formatted segment."""
    threaded = quotations.thread_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )
    return threaded.withColumn("segment", quotations.format_chat_segment())


def build_chat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as chat training text, in reply order and without quoted text. Long ones are split."""
    return quotations.assemble_transcripts(chat_transcripts(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those that are not obfuscated."""
    scanned_docs = personal_data.find_personal_data(read_corpus_table(spark, data_dir))
    return _build_span_report(
        scanned_docs,
        personal_data.PII_KINDS,
        personal_data.PII_KINDS,
        order=("kind_no", "start"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap benchmark passages, and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_corpus_table(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and the smallest id among its near duplicates."""
    components = simhash.find_near_duplicates(read_corpus_table(spark, data_dir))
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, grade and contributing terms, using a model trained on the labels."""
    docs = read_corpus_table(spark, data_dir)
    model = toxicity.train_severity_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return toxicity.predict_severity(docs, model).selectExpr(
        "doc_id",
        "toxic",
        "expected_severity",
        "int(grade) AS grade",
        "array_join(evidence, ',') AS evidence",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    return build_packing_manifest(read_corpus_table(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a sequence slot. Token ids are replaced by a checksum to avoid shuffling them."""
    encoder = TextEncoder(
        get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir).read_bytes(),
        by_word=True,
    )
    return packing.assign_slots(
        packing.tokenise_and_chunk(docs, encoder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Return whether a document is held out from training. Documents with a null id are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def _build_span_report(
    scanned_docs: DataFrame,
    counted_kinds: Sequence[str],
    kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return counts and a digest of the plain spans, and all spans formatted as `kind:start:end`, sorted by `order`."""

    def build_sort_entry(span: Column) -> Column:
        sort_keys = {
            "start": span["start"],
            "kind_no": F.array_position(F.lit(list(kinds)), span["kind"]),
        }
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(sort_keys[name].alias(name) for name in order), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, build_sort_entry))["label"], ","
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: span["plain"])
    digest = F.sha2(format_spans(plain_spans), 256).alias("base_sha256")
    return scanned_docs.select(
        "doc_id",
        *map(count_plain_spans, counted_kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
