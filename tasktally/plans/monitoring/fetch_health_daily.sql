SELECT source_name, make_timestamp(epoch_us(sent_at))::DATE AS sent_date, count(*) AS attempts,
       count(*) FILTER (succeeded) AS successes,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL AND failure = 'timeout') AS timeouts,
       count(*) - successes - client_errors - server_errors - timeouts AS other_failures,
       count(*) FILTER (attempt > 1) AS retries, count(DISTINCT run_id) AS runs,
       list_sort(list(elapsed_ms))[(count(elapsed_ms) * 50 + 99) // 100] AS p50_ms,
       list_sort(list(elapsed_ms))[(count(elapsed_ms) * 95 + 99) // 100] AS p95_ms
FROM attempts GROUP BY source_name, sent_date
