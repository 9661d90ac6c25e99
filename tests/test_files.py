"""Deal file export and import, global ordering, stored tables and seeds."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from rowcompare import assert_same_rows

from dealflow.jobs import files as jobs
from dealflow.sinks.deal_file import read_deal_file, write_deal_file
from dealflow.sinks.tables import HistoryTable, VersionedTable, materialize
from dealflow.sources import warehouse
from dealflow.sources.deal_files import import_deal_lines


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (jobs.deal_csv_export, jobs.DEAL_CSV_EXPORT_SQL),
    (jobs.deal_export_sorted, jobs.DEAL_EXPORT_SORTED_SQL),
    (jobs.model_materialize, jobs.MODEL_MATERIALIZE_SQL),
    (jobs.customer_history, jobs.CUSTOMER_HISTORY_SQL),
])
def test_against_equivalent_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


def test_export_round_trip_and_order(spark, tmp_out):
    # Made-up deals with quoting cases and many partitions, so order spans part files.
    rows = [(i, f"name {i}", "open", Decimal(i) + Decimal("0.50")) for i in range(2000)]
    rows += [(None, 'a "quoted", title', "won", Decimal("2.49")), (5, "", None, None), (7, " pad ", "won", Decimal("-2.50"))]
    df = spark.createDataFrame(rows, "order_id bigint, deal_title string, deal_status string, deal_value decimal(18,2)")
    path = os.path.join(tmp_out, "deals.csv")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_deal_file(df.repartition(13), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) > 1
    lines = read_deal_file(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(rows) + 1))
    assert lines[0].line == "name 0,open,1" and lines[-1].line == '"a ""quoted"", title",won,2'
    assert '"",,' in {r.line for r in lines} and " pad ,won,-3" in {r.line for r in lines}
    received = spark.createDataFrame(
        [(r.line_no, "deals.csv", r.line_no, r.line, dt.datetime(2024, 1, 1)) for r in lines],
        "line_id bigint, file_name string, line_no int, line string, received_at timestamp")
    back = {r.line_id: (r.title, r.status, r.value, r.malformed) for r in import_deal_lines(received).collect()}
    assert back[len(rows)] == ('a "quoted", title', "won", 2, False)
    assert back[1] == ("name 0", "open", 1, False)


def test_value_out_of_range_fails_export(spark, tmp_out):
    df = spark.createDataFrame([(1, "a", "won", Decimal("3000000000.00"))],
                               "order_id bigint, deal_title string, deal_status string, deal_value decimal(18,2)")
    with pytest.raises(Exception, match="32-bit"):
        write_deal_file(df, os.path.join(tmp_out, "bad.csv"))


def test_versioned_table_replaces_as_a_whole(spark, tmp_out):
    path = os.path.join(tmp_out, "t")
    table = VersionedTable(spark, path)
    assert table.read() is None
    materialize(spark.range(5), path)
    os.makedirs(os.path.join(path, "v=00000002"))  # a write stopped before its commit
    assert table.read().count() == 5
    materialize(spark.range(7), path)
    assert table.read().count() == 7 and table.committed_versions() == [1, 3]


def test_history_merge_closes_spans(spark, tmp_out):
    t = dt.datetime
    schema = "customer_id bigint, first_name string, last_name string, email string, updated_at timestamp"
    first = spark.createDataFrame([(1, "A", "X", None, t(2024, 1, 1)), (2, "B", "Y", None, t(2024, 1, 1))], schema)
    later = spark.createDataFrame([(1, "A", "Z", None, t(2024, 3, 1)), (1, "A", "Z", None, t(2024, 3, 1))], schema)
    table = HistoryTable(spark, os.path.join(tmp_out, "h"), "customer_id", "updated_at")
    table.merge(first)
    rows = sorted(table.merge(later).collect(), key=lambda r: (r.customer_id, r.valid_from))
    assert [(r.customer_id, r.last_name, r.valid_to, r.is_current) for r in rows] == [
        (1, "X", t(2024, 3, 1), False), (1, "Z", None, True), (2, "Y", None, True)]


def test_range_predicates_cover_every_row_once(spark):
    values = [None, -5, 0, 1, 49, 50, 99, 100, 1000, None]
    df = spark.createDataFrame([(v,) for v in values], "order_id bigint")
    preds = warehouse.range_predicates("order_id", 0, 100, 4)
    assert len(preds) == 4
    seen = []
    for p in preds:
        seen += [r.order_id for r in df.where(p).collect()]
    assert sorted(seen, key=lambda v: (v is None, v or 0)) == sorted(values, key=lambda v: (v is None, v or 0))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_deal_line_quarantine(spark, request, which):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.deal_line_quarantine(spark, source_dir), jobs.DEAL_LINE_QUARANTINE_SQL, source_dir)


def test_seed_csv_types_quotes_and_nulls(spark, tmp_out):
    from dealflow.schemas import SHOP_CUSTOMERS
    from dealflow.sources.seeds import load_seeds

    folder = os.path.join(tmp_out, "customers")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        # Made-up customers: a quoted comma, doubled quotes, an empty name, a NULL name.
        fh.write("customer_id,first_name,last_name,email,signup_date,updated_at\n")
        fh.write('1,"Di","Hale, Jr.",a@example.invalid,2024-01-02,2024-01-03T04:05:06.123456Z\n')
        fh.write('2,"q""r",,b@example.invalid,2024-02-01,2024-02-01T00:00:00.000000Z\n')
        fh.write('3,"", Vale ,,2024-03-01,2024-03-01T23:59:59.999999Z\n')
    loaded = load_seeds(spark, {"c": (folder, SHOP_CUSTOMERS)}, os.path.join(tmp_out, "tables"))["c"]
    rows = {r.customer_id: r for r in loaded.collect()}
    assert (rows[1].first_name, rows[1].last_name) == ("Di", "Hale, Jr.")
    assert (rows[2].first_name, rows[2].last_name) == ('q"r', None)
    assert (rows[3].first_name, rows[3].last_name, rows[3].email) == ("", " Vale ", None)
    assert rows[1].updated_at == dt.datetime(2024, 1, 3, 4, 5, 6, 123456) and rows[1].signup_date == dt.date(2024, 1, 2)


def test_seed_wrong_field_count_fails(spark, tmp_out):
    from dealflow.schemas import SHOP_CUSTOMERS
    from dealflow.sources.seeds import load_seeds

    folder = os.path.join(tmp_out, "customers")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        # Made-up seed with one line missing a field.
        fh.write("customer_id,first_name,last_name,email,signup_date,updated_at\n")
        fh.write("1,A,B,c@example.invalid,2024-01-02,2024-01-03T04:05:06Z\n")
        fh.write("2,A,B,2024-01-02,2024-01-03T04:05:06Z\n")
    with pytest.raises(Exception):
        load_seeds(spark, {"c": (folder, SHOP_CUSTOMERS)}, os.path.join(tmp_out, "tables"))
    assert VersionedTable(spark, os.path.join(tmp_out, "tables", "c")).read() is None


def test_line_numbers_across_split_files(spark, tmp_out):
    from dealflow.operators.ordering import number_rows

    # Made-up text files, each large enough to be read as several splits.
    folder = os.path.join(tmp_out, "lines")
    os.makedirs(folder)
    expected = []
    for part in range(3):
        lines = [f"part{part}-line{i:05d}-" + "x" * (i % 37) for i in range(2000)]
        with open(os.path.join(folder, f"part-{part:05d}.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        files = spark.read.text(folder)
        assert files.rdd.getNumPartitions() > 3
        got = number_rows(files, "line_no").orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r.line_no for r in got] == list(range(1, len(expected) + 1))
    assert [r.value for r in got] == expected


def test_command_line_runner_stores_a_job_result(spark, small_dir, tmp_out, capsys):
    from dealflow.__main__ import main

    out = os.path.join(tmp_out, "status_map")
    main(["marts.status_map", "--source", small_dir, "--out", out])
    stored = VersionedTable(spark, out).read()
    assert stored is not None and stored.columns == ["status", "deal_status", "orders"]
    assert "rows stored under" in capsys.readouterr().out


def test_empty_deal_set_exports_nothing(spark, tmp_out):
    from dealflow.sinks.deal_file import sorted_deals

    empty = spark.createDataFrame([], "order_id bigint, deal_title string, deal_status string, "
                                      "deal_value decimal(18,2)")
    path = os.path.join(tmp_out, "deals.csv")
    write_deal_file(empty, path)
    assert read_deal_file(spark, path).count() == 0
    assert sorted_deals(empty, os.path.join(tmp_out, "sorted")).count() == 0
