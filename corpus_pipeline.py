"""Pipeline that converts raw documents into token files for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. Its output is written to
Parquet and read back as the next stage's input, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation and returns an empty table for empty input. All but the last return
the retained rows unchanged, including any extra columns regardless of their names.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.frames import with_row_position
from quotemill.llm.language_id import filter_by_language, train_language_model
from quotemill.llm.mixing import select_mixed_documents, compute_tempered_weights
from quotemill.llm.queries import read_corpus_table, store_tokens
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.operators.joins import null_safe_join
from quotemill.sources.tables import save_table
from quotemill.workspace import new_job_folder

log = logging.getLogger(__name__)

# Output directory for the token files. Defaults to a new directory under `spark.checkpoint.dir`.
TOKEN_FOLDER_CONF_KEY = "spark.quotemill.tokenFolder"
# The target weights as a JSON object, such as {"web": 0.7, "books": 0.3}.
SOURCE_WEIGHTS_CONF_KEY = "spark.quotemill.sourceWeights"
# Sources whose combined weight is within this fraction may be exhausted before the mixture ends.
MIXTURE_SHORTFALL = 0.02


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents, and drop documents with no dominant language.

    Texts that are null or contain no letters are dropped. A null `lang` only excludes a document from training, but
    if no document is labelled, all are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Duplicate rows are reduced to one, null ids sort last, and null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources at their target weights, stopping before any document would be repeated.

    Weights come from the session config, in which case unlisted sources are excluded, and default to the square
    roots of the source sizes. Minor sources within `MIXTURE_SHORTFALL` can be exhausted without ending the mixture.
    Rows are returned in interleaved order. A null source is treated as a regular source, a null or empty text counts
    as one character, and duplicate rows are kept or dropped together.
    """
    weights_json = spark.conf.get(SOURCE_WEIGHTS_CONF_KEY, None)
    return select_mixed_documents(
        docs,
        json.loads(weights_json) if weights_json else compute_tempered_weights(docs),
        shortfall=MIXTURE_SHORTFALL,
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return their index: (doc_id, start, n_tokens, ids_crc32, position).

    The files are ordered by document id. `position` is a document's row position in the previous stage's output,
    so a trainer that fetches the spans by ascending position reads the mixture in its scheduled order.
    A null or empty text is encoded as just the end token. Rows with the same id, including null, are all stored and
    share a position. Existing files in the directory are never overwritten.
    """
    output_dir = spark.conf.get(TOKEN_FOLDER_CONF_KEY, None) or new_job_folder(
        spark, "tokens"
    )
    log.info("Writing token files to %s", output_dir)
    positions = (
        with_row_position(docs.select("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("position").alias("position"))
    )
    # Force a sort-merge join: Spark estimates the decoded index's size from its file list and would broadcast it.
    index = null_safe_join(
        store_tokens(docs, output_dir).hint("merge"), positions, ["doc_id"], "inner"
    )
    index.write.parquet(f"{output_dir}/index.parquet")
    return spark.read.parquet(f"{output_dir}/index.parquet")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_to_target_weights),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, and return the index of the token files."""
    job_dir = new_job_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs
