-- Portal events per log and day once the whole log has arrived.
SELECT log_name, approximate_ts::DATE AS event_day, count(*) AS event_count,
       count(*) FILTER (status LIKE '%rejected%') AS rejections,
       count(*) FILTER (snapshot_date > approximate_ts + INTERVAL 24 HOUR) AS late_events
FROM (SELECT DISTINCT * FROM portal_log)
GROUP BY ALL
