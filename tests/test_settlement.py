"""Settled sales: what decides a line, and how much waits in the stream's state."""

import datetime as dt

from starkeep.sources.storage import materialize
from starkeep.sources.tables import SOURCE_SCHEMAS
from starkeep.streaming.orders import order_events
from starkeep.streaming.settlement import SettlementSink, end_marker, settled_sales
from starkeep.streaming.sinks import BatchSink, read_batches
from tests.made_source import add_rows, header_row, line_row

TABLES = ("order_header", "order_detail")


def run(spark, root, sink):
    """Read what has arrived since the last run; returns the number of rows that still wait."""
    feeds = [spark.readStream.schema(SOURCE_SCHEMAS[t]).option("recursiveFileLookup", True).parquet(f"{root}/{t}.parquet") for t in TABLES]
    query = (settled_sales(*feeds).writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"])


def test_lines_are_decided_once_and_waiting_rows_level_off(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        sink, waiting, months = BatchSink(f"{scratch}/settled"), [], 8
        for month in range(months):
            at = lambda days, month=month: (dt.datetime(2012, 1, 1) + dt.timedelta(days=40 * month + days)).isoformat()
            order = 10 * (month + 1)
            # Five orders a month: in time, turned offline in time, revised too late, header too late, and never.
            headers = [header_row(order, arrived=at(30)), header_row(order, arrived=at(30)),
                       header_row(order + 1, arrived=at(0)), header_row(order + 1, 2, online=None, arrived=at(30)),
                       header_row(order + 2, arrived=at(0)), header_row(order + 2, 2, online=False, arrived=at(31)),
                       header_row(order + 3, arrived=at(31))]
            add_rows(spark, scratch, "order_header", headers)
            add_rows(spark, scratch, "order_detail", [line_row(order + k, arrived=at(0)) for k in (0, 0, 1, 2, 3, 4)])
            waiting.append(run(spark, scratch, sink))
        assert max(waiting[4:]) <= max(waiting[:4])
        for number in (1, 2):
            for table in TABLES:
                end_marker(spark, f"{scratch}/{table}.parquet", number, SOURCE_SCHEMAS[table])
            run(spark, scratch, sink)
        found = sorted((r["sales_order_detail_id"], r["outcome"]) for r in read_batches(spark, sink.root).collect())
        outcomes = ("sale", "not_online", "sale", "no_order", "no_order")
        assert found == sorted((10 * (10 * (m + 1) + k), outcome) for m in range(months) for k, outcome in enumerate(outcomes))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_waiting_rows_are_kept_in_files_and_a_repeated_batch_changes_nothing(spark, scratch):
    sink, waiting = SettlementSink(spark, f"{scratch}/sink"), []
    months = 5
    for month in range(months + 1):
        at = lambda days, month=month: (dt.datetime(2012, 1, 1) + dt.timedelta(days=40 * month + days)).isoformat()
        order = 10 * (month + 1)
        last = month == months  # Its rows only let the time of the others run out.
        headers = [header_row(order, arrived=at(30)), header_row(order + 1, arrived=at(0)),
                   header_row(order + 1, 2, online=None, arrived=at(30)), header_row(order + 2, arrived=at(31))]
        add_rows(spark, scratch, "order_header", headers)
        add_rows(spark, scratch, "order_detail", [line_row(order + k, arrived=at(31 if last else 0)) for k in (0, 0, 1, 2)])
        feeds = [spark.readStream.schema(SOURCE_SCHEMAS[t]).parquet(f"{scratch}/{t}.parquet") for t in TABLES]
        query = (order_events(*feeds).writeStream.foreachBatch(sink).option("checkpointLocation", f"{scratch}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        waiting.append(spark.read.parquet(f"{sink.waiting}/batch_id={month}").count())
    assert max(waiting[2:]) <= 2 * len(headers) + 2 * 4
    sink(materialize(spark.read.parquet(f"{sink.arrived}/batch_id={months}"), f"{scratch}/again"), months)
    found = sorted((r["sales_order_detail_id"], r["outcome"]) for r in read_batches(spark, sink.settled).collect())
    outcomes = ("sale", "not_online", "no_order")
    assert found == sorted((10 * (10 * (m + 1) + k), outcome) for m in range(months) for k, outcome in enumerate(outcomes))
