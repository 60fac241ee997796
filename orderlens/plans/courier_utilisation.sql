WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
), spans AS (
  SELECT runner_id, 'shift' AS kind, shift_start AS b, shift_end AS e FROM courier_shifts WHERE shift_end > shift_start
  UNION
  SELECT runner_id, 'trip', pickup_time, pickup_time + TO_MICROSECONDS((duration * 60000000)::BIGINT)
  FROM deliveries WHERE delivered AND duration > 0 AND pickup_time IS NOT NULL
), marked AS (
  SELECT *, COALESCE(b > MAX(e) OVER (PARTITION BY runner_id, kind ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS apart
  FROM spans
), numbered AS (
  SELECT *, SUM(apart::INTEGER) OVER (PARTITION BY runner_id, kind ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS island FROM marked
), merged AS (
  SELECT runner_id, kind, MIN(b) AS b, MAX(e) AS e FROM numbered GROUP BY runner_id, kind, island
), counted AS (
  SELECT runner_id, kind, b, e FROM merged WHERE kind = 'shift'
  UNION ALL
  SELECT s.runner_id, 'trip', GREATEST(s.b, t.b), LEAST(s.e, t.e)
  FROM merged s JOIN merged t ON s.runner_id = t.runner_id AND s.b < t.e AND t.b < s.e
  WHERE s.kind = 'shift' AND t.kind = 'trip'
), hours AS (
  SELECT *, UNNEST(GENERATE_SERIES(DATE_TRUNC('hour', b), e, INTERVAL 1 HOUR)) AS h FROM counted
), minutes AS (
  SELECT runner_id, kind, HOUR(h)::INTEGER AS hour,
         (EPOCH_US(LEAST(e, h + INTERVAL 1 HOUR)) - EPOCH_US(GREATEST(b, h))) / 60000000 AS m
  FROM hours
)
SELECT runner_id, hour, SUM(m) FILTER (kind = 'shift') AS shift_minutes,
       COALESCE(SUM(m) FILTER (kind = 'trip'), 0) AS busy_minutes, busy_minutes / shift_minutes AS utilisation
FROM minutes GROUP BY runner_id, hour HAVING SUM(m) FILTER (kind = 'shift') > 0
