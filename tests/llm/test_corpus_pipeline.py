from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from quotemill.sources.tables import save_table
from tests.llm.support import documents, random_text
from tests.support import configured, require_env_folder, collect_rows

PASSAGE = random_text(1_000, 20)


def make_english_text(seed):
    return " of the ".join(random_text(seed, 300).split())


@pytest.fixture(autouse=True)
def benchmark_and_tokenizer(tmp_path):
    require_env_folder("TOKENIZER_DIR")
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), tmp_path / "benchmark.parquet"
    )


def test_each_stage_produces_expected_documents(spark, tmp_path):
    clean = [(doc_id, make_english_text(doc_id), "en", "web") for doc_id in range(60)]
    clean += [
        (doc_id, make_english_text(doc_id).replace("of the", "und der"), "de", None)
        for doc_id in range(60, 68)
    ]
    unknown_language = [
        (70, None, "en", "web"),
        (71, "", None, None),
        (72, "12 34", "de", "web"),
    ]
    duplicates = [
        (80, make_english_text(0), None, "web"),
        (None, make_english_text(1).upper(), "en", "web"),
        clean[2],
    ]
    contaminated = (90, f"{make_english_text(90)} {PASSAGE}", "en", "web")
    docs_df = documents(spark, [*clean, *unknown_language, *duplicates, contaminated])

    columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            docs_df = save_table(
                stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
            )
        assert docs_df.columns == columns
        ids_by_stage.append(pq.read_table(tmp_path / name)["doc_id"].to_pylist())
    language_filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        ids_by_stage
    )
    assert Counter(language_filtered_ids) == Counter([*range(68), 80, None, 2, 90])
    assert sorted(deduplicated_ids) == [*range(68), 90]
    assert sorted(decontaminated_ids) == list(range(68))
    assert (
        set(range(60, 68)) < set(mixed_ids)
        and len(set(mixed_ids)) == len(mixed_ids) < 50
    )

    index_df = corpus_pipeline.write_token_ids(spark, docs_df, str(tmp_path))
    assert (
        [row[0] for row in collect_rows(index_df.orderBy("position"))]
        == mixed_ids
        != sorted(mixed_ids)
    )
    assert [row[0] for row in collect_rows(index_df.orderBy("start"))] == sorted(
        mixed_ids
    )


def test_single_null_source_document_does_not_truncate_mixture(spark, tmp_path):
    rows = [
        (doc_id, "x" * 8_000, "en", f"site{doc_id % 10}") for doc_id in range(1_000)
    ]
    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, documents(spark, [*rows, (-1, "stray")]), str(tmp_path)
    )
    assert sorted(row[0] for row in collect_rows(mixed_df.select("doc_id"))) == list(
        range(-1, 1_000)
    )


def test_reads_target_weights_from_session_config(spark, tmp_path):
    rows = [
        (doc_id, "x" * 8_191, "en", ("web", "books", "spam")[doc_id % 3])
        for doc_id in range(90)
    ]
    with configured(
        spark, {corpus_pipeline.SOURCE_WEIGHTS_CONF_KEY: '{"web": 0.75, "books": 0.25}'}
    ):
        mixed_df = corpus_pipeline.mix_to_target_weights(
            spark, documents(spark, rows), str(tmp_path)
        )
    assert Counter(row[0] for row in collect_rows(mixed_df.select("source"))) == {
        "web": 30,
        "books": 10,
    }


def test_does_not_overwrite_existing_token_index(spark, tmp_path):
    (tmp_path / "index.parquet").write_text("not ours")
    with configured(
        spark, {corpus_pipeline.TOKEN_FOLDER_CONF_KEY: str(tmp_path)}
    ), pytest.raises(AnalysisException):
        corpus_pipeline.write_token_ids(
            spark, documents(spark, [(1, "text")]), str(tmp_path)
        )
    assert (tmp_path / "index.parquet").read_text() == "not ours"


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
