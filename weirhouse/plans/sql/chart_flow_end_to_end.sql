SELECT chart_name AS chart_key,
    * EXCLUDE (chart_name, chart_date) REPLACE (regexp_extract(peak, '^[0-9]*') AS peak)
FROM chart_rows
