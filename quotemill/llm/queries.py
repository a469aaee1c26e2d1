"""Corpus operators with their production settings, each exposed as a function of (spark, data_dir).

`data_dir` contains the tables `documents`, `pages`, `embeddings` and `benchmark` as `<table>.parquet`. Queries that
write files use a new folder under `spark.checkpoint.dir`; call the operator directly to choose the output path.
"""

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    format_string,
    length,
    size,
    to_json,
)

from quotemill.llm.decontamination import find_benchmark_overlaps
from quotemill.llm.html_text import extract_main_text
from quotemill.llm.language_id import predict_language, train_language_model
from quotemill.llm.licenses import scan_licenses
from quotemill.llm.mixing import mix_sources, compute_tempered_weights
from quotemill.llm.neighbours import find_nearest_neighbours
from quotemill.llm.simhash import find_simhash_components
from quotemill.llm.token_store import read_token_store, write_token_store
from quotemill.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from quotemill.llm.warc import parse_page_id, read_warc, write_warc
from quotemill.workspace import new_job_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def store_tokens(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids and read back per-document metadata. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_store(docs, output_dir, tokenizer_file, END_OF_DOCUMENT, by_words=True)
    return read_token_store(docs.sparkSession, output_dir, with_ids=False)


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% `held_out` split."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = predict_language(
        "text", train_language_model(docs.filter(~is_held_out))
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training stream of all documents, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_tempered_weights(docs)).drop("text_hash")


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses, a review flag for unconfirmed matches, and the findings as JSON."""
    scan_results = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return scan_results.select(
        "doc_id",
        array_join(array_sort(array_distinct(confirmed["license"])), ",").alias(
            "licenses"
        ),
        (size(confirmed) < size("findings")).alias("needs_review"),
        to_json("findings").alias("findings"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, and read back per-record metadata."""
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"), new_job_folder(spark, "warc")
    )
    records = read_warc(archives).filter("is_last")
    return records.select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        (col("chunk_no") + 1).alias("n_chunks"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as a single line."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), separator=" "
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 4.
    """
    components = find_simhash_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def compute_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
    WITH urls AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules(host, path, verdict)
        ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark passage, with the matching item and the overlap's position."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs, benchmark).drop("text_hash")


def store_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, and read back each document's start offset, length and checksum."""
    return store_tokens(
        read_corpus_table(spark, data_dir, "documents"), new_job_folder(spark, "tokens")
    )
