WITH parcels AS (
    SELECT min(nullif(carrier, '')) AS carrier, min(shipped_ts)::DATE AS left_on, min(delivered_ts)::DATE AS arrived_on,
           max(left_on) OVER () AS last_day
    FROM silver_shipments
    GROUP BY shipment_id
),
followed AS (
    SELECT carrier, coalesce(arrived_on <= last_day, false) AS has_arrived,
           (if(has_arrived, arrived_on, last_day) - left_on)::INT AS days
    FROM parcels
    WHERE days >= 0
),
steps AS (
    SELECT carrier, days,
           (SELECT count(*) FROM followed f WHERE f.carrier IS NOT DISTINCT FROM a.carrier AND f.days >= a.days)
               AS under_way,
           count(*) AS delivered
    FROM followed a
    WHERE has_arrived
    GROUP BY carrier, days
)
SELECT *, 1 - product(1 - delivered / under_way) OVER (PARTITION BY carrier ORDER BY days) AS delivered_share FROM steps
