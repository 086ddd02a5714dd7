"""Queries that run each corpus operator on the standard tables with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.llm.chat.formatting import format_chats
from keelsync.llm.decontamination.leaks import flag_leaks
from keelsync.llm.dedup.lines import drop_repeated_lines
from keelsync.llm.dedup.simhash import near_duplicate_groups
from keelsync.llm.html_text.extraction import (
    extract_main_text,
    fit_extractor,
    generate_labelled_pages,
)
from keelsync.llm.quality.rules import fit_quality_rules, apply_quality_rules
from keelsync.llm.secret_scan.examples import generate_training_examples
from keelsync.llm.secret_scan.patterns import PATTERNS
from keelsync.llm.secret_scan.scanner import find_secrets, fit_secret_tagger
from keelsync.llm.tables import read_table
from keelsync.llm.tokens.byte_bpe import ByteBpe, encode_texts
from keelsync.llm.tokens.files import read_token_files, write_token_files
from keelsync.llm.tokens.words import resolve_vocabulary_file
from keelsync.llm.toxicity.classifier import fit_toxicity, score_toxicity
from keelsync.session import scratch_folder, ensure_min_partitions

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SECRET_EXAMPLES = 700
PAGE_EXAMPLES = 480
TOXIC_SCORE = 0.3


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or paraphrased."""
    documents = read_table(spark, data_dir, "documents")
    flagged = flag_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "max_overlap")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    kept_sha256 = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of the regex matches."""
    documents = read_table(spark, data_dir, "documents")
    tagger = fit_secret_tagger(generate_training_examples(documents, SECRET_EXAMPLES))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        ensure_min_partitions(documents), tagger, whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML after a minimum-cost repair of its role order."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = score_toxicity(ensure_min_partitions(documents), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_extractor(generate_labelled_pages(pages, PAGE_EXAMPLES))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(ensure_min_partitions(pages), model).select(
        "page_id", "url", "text", n_chars
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    documents = read_table(spark, data_dir, "documents")
    path = scratch_folder(spark, "tokens").path
    tokenizer_file = resolve_vocabulary_file(WORD_VOCABULARY)
    write_token_files(documents, path, tokenizer_file, END_OF_DOCUMENT, by_word=True)
    ids_crc32 = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE and return digests of both results."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    tokenizer = ByteBpe.load(resolve_vocabulary_file(BYTE_VOCABULARY))
    return encode_texts(documents, tokenizer, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the fixed and learned quality rules."""
    documents = read_table(spark, data_dir, "documents")
    rules = fit_quality_rules(documents, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(ensure_min_partitions(documents), rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )
