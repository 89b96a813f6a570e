"""Helper for running a job's reference SQL in DuckDB."""

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query against the pages table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        return connection.sql(sql).to_arrow_table()
