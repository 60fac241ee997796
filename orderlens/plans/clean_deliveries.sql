-- clean_deliveries: DuckDB statement of the result, over the raw tables.
SELECT order_id, runner_id,
    CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
    TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
    CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
FROM (SELECT DISTINCT * FROM runner_orders)
