SELECT (landed_on - event_ts::DATE)::INT AS days_late, count(*) AS event_count,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM landed_events
GROUP BY days_late
