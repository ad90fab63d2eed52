"""Streaming jobs over a feed that arrives in several files."""

import os

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pyspark.errors import AnalysisException

from starkeep.jobs import expected_sql, streams
from starkeep.sources.tables import stream_source
from starkeep.streaming.orders import order_events
from starkeep.streaming.sinks import LineCountSink
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir
from tests.made_source import add_rows, header_row, line_row


@pytest.fixture(scope="module")
def split_feed(tmp_path_factory):
    """The sf0.01 tables, with each order table split at one moment into two files delivered in turn."""
    source = data_dir("sf0.01")
    folder = tmp_path_factory.mktemp("feed")
    for name in ("product_extract", "person_extract", "customer_extract"):
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), folder / f"{name}.parquet")
    header = pq.read_table(os.path.join(source, "order_header.parquet"))
    cut = pc.min(header["modified_date"]).as_py() + (
        pc.max(header["modified_date"]).as_py() - pc.min(header["modified_date"]).as_py()) / 2
    for part, (keep, stamp) in enumerate([(pc.less_equal, 1_000_000_000), (pc.greater, 1_000_000_100)], 1):
        for name in ("order_header", "order_detail"):
            table = pq.read_table(os.path.join(source, f"{name}.parquet"))
            target = folder / f"{name}-{part}.parquet"
            pq.write_table(table.filter(keep(table["modified_date"], cut)), target)
            os.utime(target, (stamp, stamp))
    return str(folder)


def test_facts_stream_over_two_deliveries_equals_the_batch_result(spark, split_feed):
    df = streams.stream_order_lines_to_facts(spark, split_feed)
    expected = duck_rows(expected_sql()["stream_order_lines_to_facts"], data_dir("sf0.01"), df.columns)
    assert_same_rows(df, expected)


def test_top_sellers_stream_over_two_deliveries_equals_the_batch_result(spark, split_feed):
    df = streams.stream_top_sellers(spark, split_feed)
    expected = duck_rows(expected_sql()["stream_top_sellers"], data_dir("sf0.01"), df.columns)
    assert_same_rows(df, expected)


def test_late_members_stream_loads_or_holds_every_online_line_once(spark):
    source = data_dir("sf0.01")
    rows = streams.stream_facts_with_late_dimension_members(spark, source).collect()
    ids = [r["sales_order_detail_id"] for r in rows]
    assert len(ids) == len(set(ids))
    loaded = [r for r in rows if r["status"] == "loaded"]
    assert loaded and all(r["customer_key"] is not None and r["product_key"] is not None for r in loaded)
    con = duckdb.connect()
    online_lines = con.sql(f"""
        WITH h AS (SELECT * FROM read_parquet('{source}/order_header.parquet')
                   QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1)
        SELECT count(DISTINCT d.sales_order_detail_id)
        FROM read_parquet('{source}/order_detail.parquet') d JOIN h USING (sales_order_id)
        WHERE h.online_order_flag""").fetchall()[0][0]
    assert len(ids) == online_lines


def test_late_members_wait_in_files_and_not_in_streaming_state(spark, split_feed, monkeypatch):
    run, plans = streams._run, []

    def noted(stream, sink, checkpoint):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        run(stream, sink, checkpoint)

    monkeypatch.setattr(streams, "_run", noted)
    split = streams.stream_facts_with_late_dimension_members(spark, split_feed)
    whole = streams.stream_facts_with_late_dimension_members(spark, data_dir("sf0.01"))
    assert plans and not any(step in plan for plan in plans for step in ("Join", "Deduplicate", "Aggregate"))
    assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        stream_source(spark, str(tmp_path), "order_header")


def test_running_counts_follow_late_headers_and_revisions_without_streaming_state(spark, scratch):
    sink, counts = LineCountSink(spark, f"{scratch}/sink"), []
    deliveries = [  # made up: a line before its header, then the header, then a revision that turns the order offline
        ([header_row(1)], [line_row(1), line_row(1), line_row(2, product=2)]),
        ([header_row(2)], [line_row(1), line_row(1, line=12)]),
        ([header_row(1, 2, online=False)], [line_row(2, line=22, product=2)]),
    ]
    for number, (headers, lines) in enumerate(deliveries):
        add_rows(spark, scratch, "order_header", headers)
        add_rows(spark, scratch, "order_detail", lines)
        feed = order_events(*(stream_source(spark, scratch, t) for t in ("order_header", "order_detail")))
        query = feed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        counts.append({r["product_id"]: r["lines"] for r in sink.counts.current(spark).collect() if r["lines"]})
    assert counts == [{1: 1}, {1: 2, 2: 1}, {2: 2}]
