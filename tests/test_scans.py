"""Scans of comments, column names and schemas, and the CSV source, on small made-up tables."""

import datetime as dt

from dealclock.plans import scan_jobs
from dealclock.sources.schemas import SOURCE_SCHEMAS
from dealclock.sources.tables import read_table

NOON = dt.datetime(2025, 3, 1, 12)


def test_every_match_in_every_comment_line_counts(spark, tmp_path):
    comments = [  # the addresses and passwords are made up for the test
        (1, "call 10.0.0.1 and 10.0.0.2\nagain 10.0.0.1"),
        (1, "call 10.0.0.1 and 10.0.0.2\nagain 10.0.0.1"),  # a repeated row
        (2, "10.0.0.1 10.0.0.1\npwd=secret1 in prod_main"), (3, "nothing here"), (4, ""), (5, None)]
    spark.createDataFrame([(i, 7, 8, 60, NOON, NOON, text) for i, text in comments],
                          SOURCE_SCHEMAS["time_entries"]).write.parquet(f"{tmp_path}/time_entries.parquet")
    got = {(r.kind, r.finding): (r.n_lines, r.n_entries)
           for r in scan_jobs.comment_line_scan(spark, str(tmp_path)).collect()}
    assert got == {("ip", "10.0.0.1"): (3, 2), ("ip", "10.0.0.2"): (1, 1),
                   ("credential", "pwd=secret1"): (1, 1), ("db_name", "prod_main"): (1, 1)}


def test_forbidden_columns_name_the_first_pattern(spark, tmp_path):
    spark.createDataFrame([], "id long, Email_Name string, contact struct<city:string,phone:string>").write.parquet(
        f"{tmp_path}/people.parquet")
    got = scan_jobs.forbidden_column_scan(spark, str(tmp_path), ("people",)).collect()
    assert {tuple(r) for r in got} == {("people", "Email_Name", "name"), ("people", "contact.phone", "phone")}
    assert scan_jobs.forbidden_column_scan(spark, str(tmp_path), ("people",), ["^zip"]).count() == 0


def test_schema_differences_are_listed(spark, tmp_path):
    spark.createDataFrame([], "VALUE string, task_id string, link_id long, extra int").write.parquet(
        f"{tmp_path}/task_links.parquet")
    got = {r.column_name: (r.issue, r.expected_type, r.actual_type)
           for r in scan_jobs.schema_contract_check(spark, str(tmp_path), ("task_links",)).collect()}
    assert got == {"field_id": ("missing", "int", None), "task_id": ("type", "bigint", "string"),
                   "extra": ("unexpected", None, "int")}


def test_csv_tables_get_the_declared_types(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text(
        "invoice_id,tax_id,issue_date,base_amount,kind,series\n1,B01,2025-03-01,10.5,invoice,A\n2,,,,,\n")
    df = read_table(spark, str(tmp_path), "invoices", "csv")
    assert df.schema == SOURCE_SCHEMAS["invoices"]
    assert [tuple(r) for r in df.orderBy("invoice_id").collect()] == [
        (1, "B01", dt.date(2025, 3, 1), 10.5, "invoice", "A"), (2, None, None, None, None, None)]
