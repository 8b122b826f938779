"""Corpus queries over a folder's ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Each table is stored as Parquet at ``TABLE.parquet``. Queries that write files take a new ``target``
folder, which defaults to scratch space.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, get, sha2, size

from tillhouse.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_extraction,
    language,
    pii,
    simhash,
    token_files,
    toxicity,
    warc,
)
from tillhouse.llm.vocabularies import read_tokenizer_json
from tillhouse.sources.files import escape_glob
from tillhouse.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SECRET_CONFIG_KEY = "spark.tillhouse.surrogates.secret"

_TRIAL_SECRET = "trial run"
_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(escape_glob(f"{folder}/{table}.parquet"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact deduplication decision, ignoring whitespace in the text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    models = language.fit_language_models(documents.filter(~held_out))
    return language.detect_languages(documents, models).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC, then read back each page's capture metadata."""
    pages = read_table(spark, folder, "pages")
    files = warc.write_archives(
        pages, target or create_scratch_folder(spark, "archives")
    )
    captures = warc.assemble_captures(warc.read_archives(files, payloads=False))

    def extract_page_id(related_column: str) -> Column:
        return get(related_column, 0)["fields"]["page-id"].cast("long")

    return captures.select(
        extract_page_id("related").alias("page_id"),
        coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        extract_page_id("original.related").alias("refers_to"),
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    target = target or create_scratch_folder(spark, "tokens")
    tokenizer_json = read_tokenizer_json(WORD_TOKENIZER, tokenizers)
    documents = read_table(spark, folder, "documents")
    token_files.write_token_files(documents, target, tokenizer_json, END_OF_DOCUMENT_ID)
    tokens = token_files.read_token_files(spark, target, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in the documents with surrogates keyed by the session's secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can recompute these surrogates", SECRET_CONFIG_KEY
        )
    documents = read_table(spark, folder, "documents")
    return pii.pseudonymize_pii(documents, (secret or _TRIAL_SECRET).encode())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_extraction.extract_main_text(read_table(spark, folder, "pages"))


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's documents, holding out a fifth of the labels."""
    labels = read_table(spark, folder, "labels").filter(_assign_fold(5) != 0)
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` fifth's labels from training."""
    documents = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(documents, train_toxicity_model(spark, folder))
    return scores.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def bpe_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return with_bpe_digests(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def with_bpe_digests(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return the ``bpe_digests`` columns and the token ``ids`` for the given documents."""
    tokenizer_json = read_tokenizer_json(BYTE_TOKENIZER, tokenizers)
    return bpe.encode_documents(documents, tokenizer_json, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in each document, within an edit distance of 10% of the item length."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


QUERIES = (
    exact_duplicates,
    document_languages,
    archived_pages,
    stored_tokens,
    pseudonymised_documents,
    page_texts,
    toxicity_scores,
    near_duplicates,
    bpe_digests,
    contaminated_documents,
)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
