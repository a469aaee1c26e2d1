"""Verify that each streaming job matches the batch result despite out-of-order input, crashes and restarts."""

from contextlib import contextmanager
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from quotemill.operators.cleaning import clean_quotes
from quotemill.queries import streams
from quotemill.settings import BATCH_BYTES, FILE_ROWS, MAX_DELTAS
from quotemill.sources.sheets import read_sheets, stream_sheets
from quotemill.sources.tables import read_table, stream_table
from quotemill.streaming.activity import FeedLateness, SearchTrends, UploadSessions
from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.board import PriceBoard
from quotemill.streaming.tables import CleanedLayer, DailyPrices, MasterUpsert
from tests.awkward import MALFORMED_LINES
from tests.brute_force import read_table_rows
from tests.support import (
    LARGE_SCALE_CONF,
    HEADER,
    NAN,
    LOW_BROADCAST_LIMIT_CONF,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    configured,
    day,
    parse_utc_timestamp,
    max_shuffle_rows,
    make_message,
    quote,
    stopping_at_commit,
    write_tables,
)


def write_input_batch(input_dir, table: str, rows: list[dict]) -> None:
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    # Write to a temporary path and rename, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), input_dir / "draft")
    (input_dir / "draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@contextmanager
def stopping_after_batch(job_type):
    """Simulate a crash between the batch write and the checkpoint commit, and assert that the block raises."""
    original_apply = job_type.apply

    def apply_and_fail(job, batch, batch_id) -> None:
        original_apply(job, batch, batch_id)
        raise InterruptedError("stopped on purpose")

    with mock.patch.object(job_type, "apply", apply_and_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@pytest.mark.parametrize(
    "job_type, table, needs_master, sql",
    [
        (MasterUpsert, "quote_feed", True, streams.STREAM_MASTER_UPSERT_SQL),
        (DailyPrices, "quote_feed", False, streams.STREAM_PRICES_BY_DATE_SQL),
        (PriceBoard, "quote_feed", False, streams.STREAM_PRICE_BOARD_SQL),
        (PriceAlerts, "quote_feed", True, streams.STREAM_PRICE_ALERTS_SQL),
        (FeedLateness, "quote_feed", False, streams.STREAM_FEED_LATENESS_SQL),
        (UploadSessions, "quote_feed", False, streams.STREAM_UPLOAD_SESSIONS_SQL),
        (SearchTrends, "dashboard_requests", True, streams.STREAM_SEARCH_TRENDS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batching_and_restarts_do_not_change_result(
    spark, awkward_dir, tmp_path, job_type, table, needs_master, sql
):
    def run_job():
        master = (
            [read_table(spark, awkward_dir, "master_quotes")] if needs_master else []
        )
        job = job_type(spark, str(tmp_path / "job"), *master)
        return job.catch_up(stream_table(spark, str(tmp_path), table))

    rows = read_table_rows(awkward_dir, table)
    write_input_batch(tmp_path, table, rows[0::3])
    run_job()
    write_input_batch(tmp_path, table, rows[1::3])
    if job_type is not PriceAlerts:
        with stopping_at_commit("table"):
            run_job()
    with stopping_after_batch(job_type):
        run_job()
    write_input_batch(tmp_path, table, rows[2::3])
    assert_matches_sql(run_job(), sql, awkward_dir)


def test_later_duplicate_replaces_stored_row_when_it_sorts_first(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, price in enumerate([5, 3, 4]):
        lines = [
            HEADER,
            f"Leek,Leek,,,,,kg,{price},{price},{price}",
            *MALFORMED_LINES[i::2],
        ]
        (input_dir / f"{i}.csv").write_text("\n".join(lines))
        stream = stream_sheets(spark, str(input_dir), str(tmp_path / "seen"))
        result_df = CleanedLayer(spark, str(tmp_path / "job")).catch_up(stream)
        assert_rows(result_df, clean_quotes(read_sheets(spark, str(input_dir))))
    assert result_df.filter("name = 'Leek'").first().average == 3


def test_stream_limits_batch_size_uses_rocksdb_state_and_vacuums_old_versions(
    spark, tmp_path
):
    for batch in ([1, 1], [1, 2], [2]):
        write_input_batch(
            tmp_path,
            "quote_feed",
            [make_message(message_id, "2024-03-01") for message_id in batch],
        )
    job = FeedLateness(spark, str(tmp_path / "job"))
    with configured(spark, {BATCH_BYTES.key: 1, MAX_DELTAS.key: 2}):
        query = job.start(
            stream_table(spark, str(tmp_path), "quote_feed"), keep_versions=1
        )
        query.awaitTermination()
    assert len(list(tmp_path.glob("job/table/data/*.delta"))) == 1
    assert query.lastProgress.batchId == 2
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert_rows(job.result().select("delivery_count", "message_count"), [(5, 2)])


def test_alert_reads_are_pruned_to_batch_month_partitions(
    spark, quotes, table, tmp_path
):
    job = PriceAlerts(spark, str(tmp_path), quotes(quote(on="2023-12-01")))
    job.apply(
        job.prepare(
            table(
                "quote_feed",
                [make_message(1, "2024-03-01", on="2024-01-05", average=99.0)],
            )
        ),
        0,
    )
    # Corrupt the January partition so that any attempt to read it fails.
    (january_file,) = tmp_path.glob("table/month=2024-01/*.parquet")
    original_bytes = january_file.read_bytes()
    january_file.write_bytes(b"?")
    for batch_id in (1, 2):
        job.apply(
            job.prepare(
                table("quote_feed", [make_message(2, "2024-03-01", average=1.0)])
            ),
            batch_id,
        )
    january_file.write_bytes(original_bytes)
    assert_rows(
        job.result().select("message_id", "direction"), [(1, "up"), (2, "down")]
    )


def test_alerts_store_spans_only_for_closing_prices_and_shuffle_only_batch_series(
    spark, quotes, table, tmp_path
):
    days = [day("2024-03-01") + timedelta(offset) for offset in range(61)]
    job = PriceAlerts(
        spark,
        str(tmp_path),
        quotes(*(quote(f"Leek {n}", date) for n in range(50) for date in days)),
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("price_spans/**/*.parquet")
        )
        == 2 * 50
    )
    messages = [
        make_message(i, "2024-05-01", "Leek 7", days[i], 99.0) for i in range(20)
    ]
    batch = job.prepare(table("quote_feed", messages))
    with configured(spark, LOW_BROADCAST_LIMIT_CONF):
        assert max_shuffle_rows(job._last_prices(batch)) < 50
        job.apply(batch, 0)
    assert_rows(
        job.result().select("message_id", "reference_date"),
        list(enumerate(days[:19], 1)),
    )


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_CONF | {FILE_ROWS.key: 1}], ids=["small", "huge"]
)
def test_alerts_use_last_valid_price_across_months_and_gaps_once_per_message(
    spark, tmp_path, limits
):
    quote_dates = [
        "2022-11-30",
        "2022-12-30",
        "2022-12-31",
        "2023-01-01",
        "2023-01-20",
        "2024-02-10",
        "2024-02-20",
    ]
    history = [
        quote("", quote_date, price, "")
        for price, quote_date in enumerate(quote_dates, 1)
    ]
    invalid = [
        quote("", f"2023-01-2{n}", price, "")
        for n, price in enumerate([None, NAN, 0.0, -1.0], 1)
    ]
    null_keys = [
        quote("", None, 99.0, ""),
        quote("", "2023-06-01", 99.0, None),
        quote(None, "2023-06-01", 99.0, ""),
    ]
    daily = [
        quote("", day("2022-11-29") + timedelta(offset), 99.0, "")
        for offset in range(800)
    ]
    feed = [
        make_message(i, "2025-03-01") | row
        for i, row in enumerate([*daily, *invalid, *null_keys, quote()])
    ]
    data_dir = write_tables(
        tmp_path,
        master_quotes=[*history, history[-1], *invalid, *null_keys],
        quote_feed=feed * 2,
    )
    with configured(spark, limits):
        alerts = streams.stream_price_alerts(spark, data_dir)
    assert alerts.count() == 798
    assert_matches_sql(alerts, streams.STREAM_PRICE_ALERTS_SQL, data_dir)


def test_alerts_recover_from_crash_during_price_spans_commit(
    spark, quotes, table, tmp_path
):
    master = quotes(quote(on="2024-01-05"), quote(on="2024-01-20"))
    with stopping_at_commit("price_spans"):
        PriceAlerts(spark, str(tmp_path), master)
    job = PriceAlerts(spark, str(tmp_path), master)
    messages = [
        make_message(month, "2024-03-01", on=f"2024-0{month}-10", average=99.0)
        for month in (1, 2)
    ]
    job.apply(job.prepare(table("quote_feed", messages)), 0)
    assert_rows(
        job.result().select("message_id", "reference_date"),
        [(1, day("2024-01-05")), (2, day("2024-01-20"))],
    )


def test_late_message_merges_upload_sessions_in_running_stream(spark, tmp_path):
    start_ts = "2024-03-01 10:00"
    middle_ts = "2024-03-01 10:30"
    end_ts = "2024-03-01 11:00"
    write_input_batch(
        tmp_path, "quote_feed", [make_message(1, start_ts), make_message(2, end_ts)]
    )
    job = UploadSessions(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "quote_feed"), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(
            job.result().select("message_count", "silent_seconds"),
            [(1, None), (1, 3600)],
        )
        write_input_batch(
            tmp_path,
            "quote_feed",
            [make_message(3, middle_ts), make_message(1, start_ts)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.result(),
        [
            (
                "North",
                parse_utc_timestamp(start_ts),
                parse_utc_timestamp(end_ts),
                3,
                None,
            )
        ],
    )
