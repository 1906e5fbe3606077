SELECT to_timestamp((floor(epoch_us(sent_at) / 900e6) - quarters_back) * 900) AS window_start,
       count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
       failures / count(*) AS failure_share, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM attempts)
WHERE source_name = 'todos' AND epoch_us(logged_at) - epoch_us(sent_at) <= 3600e6
GROUP BY window_start
