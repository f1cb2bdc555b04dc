-- Failure rate per topic and UTC arrival hour.
WITH {decoded}
SELECT topic, make_timestamp(epoch_us("timestamp") - ((epoch_us("timestamp") % 3600000000) + 3600000000) % 3600000000) AS hour,
       count(*) AS deliveries, count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       count(*) FILTER (WHERE error IS NOT NULL) / count(*) AS rate
FROM decoded GROUP BY ALL
