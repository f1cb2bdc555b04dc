-- Flush triggers and failures per host and UTC day.
SELECT host, CAST(log_time AS DATE) AS day,
       count(*) FILTER (WHERE message = 'Flush batch by size') AS by_size,
       count(*) FILTER (WHERE message = 'Flush batch by timeout') AS by_timeout,
       count(*) FILTER (WHERE starts_with(message, 'Unable to flush batch, ')) AS failed,
       count(*) FILTER (WHERE starts_with(message, 'Unable to deserialize: ')) AS decode_errors
FROM consumer_log GROUP BY ALL
