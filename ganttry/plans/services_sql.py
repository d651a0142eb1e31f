"""DuckDB SQL reference implementations of the service queries, used as test oracles."""

_NAMES = """
answers AS (
    SELECT * FROM service_responses WHERE http_status = 200
    QUALIFY row_number() OVER (
        PARTITION BY site, url_path ORDER BY fetched_at DESC, response_id DESC) = 1),
catalogues AS (
    SELECT site, regexp_extract_all(payload, '"name":"([a-zA-Z0-9_]*)"', 1) AS found
    FROM answers WHERE url_path = ''),
names AS (
    SELECT site, (generate_subscripts(found, 1) - 1)::INTEGER AS name_no,
        unnest(found) AS table_name
    FROM catalogues)"""

SERVICE_TABLE_NAMES = f"WITH {_NAMES} SELECT * FROM names"

SERVICE_FETCH_TABLES = f"""
WITH {_NAMES},
requests AS (SELECT DISTINCT site, table_name, table_name || '/' AS url_path FROM names),
fetched AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.value') END AS records
    FROM requests LEFT JOIN answers USING (site, url_path))
SELECT site, table_name, url_path, response_id,
    CASE WHEN response_id IS NULL THEN 'no_answer' WHEN json_type(records) = 'ARRAY' THEN 'ok'
         ELSE 'bad_body' END AS outcome,
    CASE WHEN json_type(records) = 'ARRAY' THEN json_array_length(records)::BIGINT END
        AS record_count
FROM fetched"""
