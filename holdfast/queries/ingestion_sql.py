"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.ingestion`."""

from holdfast.queries.shared_sql import CHARGES_ARE_NUMERIC, CLEANED_CTE

CLEANED_CUSTOMERS = f"WITH {CLEANED_CTE} FROM cleaned"

REJECTED_CUSTOMERS = f"""
SELECT *, if(totalcharges IN (' ', '_'), 'blank_totalcharges', 'bad_totalcharges') AS reason
FROM raw_customers WHERE totalcharges <> '' AND NOT {CHARGES_ARE_NUMERIC}"""

APPEND_DATED_LOADS = f"""
WITH {CLEANED_CTE}
SELECT r.load_date, count(*) AS raw_rows,
    count(*) FILTER (r.totalcharges IN (' ', '_')) AS blank_rows,
    count(*) FILTER (c.row_id IS NULL AND r.totalcharges NOT IN (' ', '_')) AS bad_rows,
    count(c.row_id) AS processed_rows, count(*) FILTER (c.churn = 1) AS churned_rows
FROM raw_customers r LEFT JOIN cleaned c ON c.row_id = r.row_id GROUP BY r.load_date"""

UPSERT_LATEST_CUSTOMERS = f"""
WITH {CLEANED_CTE}
SELECT customerid, * EXCLUDE (customerid),
    min(load_date) OVER (PARTITION BY customerid) AS first_load_date
FROM cleaned WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY load_date DESC, row_id DESC) = 1"""

PREVIEW_JOB_ROWS = """
SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY row_id))::int AS row_no,
    * EXCLUDE (job_id, load_date)
FROM upload_rows QUALIFY row_no <= 10"""
