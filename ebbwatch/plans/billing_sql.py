"""DuckDB SQL equivalents of the queries on CSV billing exports."""

from ebbwatch.plans.sales_sql import OWNED_LINES_CTE

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""
_NUMBER_PATTERN = "-?[0-9]{1,16}([.][0-9]{1,2})?"
_FIELD_NAMES = (
    "country",
    "customer_id",
    "source_customer_id",
    "bill_number",
    "bill_date",
)
_RAW_FIELD_EXPRS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in (*_FIELD_NAMES, "amount", "units")
)

# CTEs for all parsed export records with their rejection reasons, and for the accepted records.
RECORDS_CTE = f"""
lines AS (
  SELECT file_id, tenant, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
  FROM (SELECT *, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS texts
        FROM billing_files WHERE contains(file_name, 'billing'))
), split AS (
  SELECT *, CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)+') THEN [
           CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[1:-2] END
           FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},')] END AS fields
  FROM lines WHERE line <> ''
), headed AS (
  SELECT *, first([lower(name) FOR name IN fields]) OVER in_file AS header
  FROM split WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
  QUALIFY row_number() OVER in_file > 1
), records AS (
  SELECT *,
    CASE WHEN header IS NULL THEN 'broken quoting in the header'
         WHEN fields IS NULL THEN 'broken quoting'
         WHEN len(fields) <> len(header) THEN 'field count differs from the header'
         WHEN NOT regexp_full_match(customer_id, '[0-9]+')
           OR try_cast(coalesce(customer_id, '0') AS BIGINT) IS NULL THEN 'malformed customer_id'
         WHEN NOT regexp_full_match(bill_number, '[0-9]+')
           OR try_cast(coalesce(bill_number, '0') AS BIGINT) IS NULL THEN 'malformed bill_number'
         WHEN NOT regexp_full_match(bill_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           OR bill_date LIKE '0000%'
           OR try_cast(coalesce(bill_date, 'epoch') AS DATE) IS NULL THEN 'malformed bill_date'
         WHEN NOT regexp_full_match(amount, '{_NUMBER_PATTERN}') THEN 'malformed amount'
         WHEN NOT regexp_full_match(units, '{_NUMBER_PATTERN}') THEN 'malformed units' END AS detail,
    CASE WHEN detail LIKE 'malformed%' THEN 'bad_value'
         WHEN detail IS NOT NULL THEN 'bad_shape' END AS reason
  FROM (SELECT *, {_RAW_FIELD_EXPRS} FROM headed)
), accepted AS (
  SELECT file_id, line_no, tenant, country, try_cast(customer_id AS BIGINT) AS customer_id,
         source_customer_id, try_cast(bill_number AS BIGINT) AS bill_number,
         try_cast(bill_date AS DATE) AS bill_date, try_cast(amount AS DECIMAL(18, 2)) AS amount,
         try_cast(units AS DECIMAL(18, 2)) AS units
  FROM records WHERE reason IS NULL
), originals AS (
  SELECT *, min(file_id) OVER (PARTITION BY tenant, file_name, content) AS original
  FROM billing_files
)"""

ACCEPTED_RECORDS = f"WITH {RECORDS_CTE} SELECT * FROM accepted"

BILLING_FILES_AUDIT = f"""
WITH {RECORDS_CTE}
SELECT file_id, originals.tenant,
       CASE WHEN NOT contains(file_name, 'billing') THEN 'skipped'
            WHEN count(line_no) = 0 THEN 'empty' ELSE 'read' END AS status,
       count(line_no) AS records, count(line_no) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'bad_shape') AS bad_shape,
       count(*) FILTER (reason = 'bad_value') AS bad_value, nullif(original, file_id) AS resent_of
FROM originals LEFT JOIN records USING (file_id)
GROUP BY file_id, originals.tenant, file_name, original"""

BILLING_REJECTION_REASONS = f"""
WITH {RECORDS_CTE}
SELECT tenant, reason, detail, count(*) AS records, count(DISTINCT file_id) AS files
FROM records WHERE reason IS NOT NULL GROUP BY 1, 2, 3"""

BOOKED_LINES = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (file_id, line_no) FROM accepted
WHERE file_id IN (SELECT original FROM originals)"""

LEDGER_INVOICE_CHANGES = f"""
WITH {OWNED_LINES_CTE}, bills AS (
  SELECT country, customer_id, bill_number, count(added) AS added_lines,
         max(bill_date) FILTER (added IS NULL) AS previous_bill_date, max(bill_date) AS bill_date,
         sum(coalesce(amount, 0)) FILTER (added IS NULL) AS previous_amount,
         coalesce(sum(amount), 0) AS amount
  FROM (FROM owned UNION ALL BY NAME
        SELECT *, true AS added FROM ({BOOKED_LINES}) SEMI JOIN listed USING (tenant, country))
  WHERE customer_id IS NOT NULL AND bill_number IS NOT NULL AND bill_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT country, customer_id, bill_number,
       CASE WHEN previous_amount IS NULL THEN 'new'
            WHEN (previous_amount > 0) <> (amount > 0) THEN if(amount > 0, 'revived', 'cancelled')
            WHEN bill_date > previous_bill_date THEN 'redated'
            WHEN amount <> previous_amount THEN 'changed' ELSE 'unchanged' END AS effect,
       added_lines, previous_bill_date, bill_date, previous_amount, amount
FROM bills WHERE added_lines > 0"""
