WITH parcels AS (
    SELECT min(nullif(carrier, '')) AS carrier, min(shipped_ts)::DATE AS left_on, min(delivered_ts)::DATE AS arrived_on
    FROM silver_shipments
    GROUP BY shipment_id
),
days_since_leaving AS (
    SELECT carrier, arrived_on,
           unnest(generate_series(left_on, (SELECT max(left_on) FROM parcels), INTERVAL 1 DAY))::DATE AS transit_date
    FROM parcels
)
SELECT carrier, transit_date, count(*) AS parcels
FROM days_since_leaving
WHERE arrived_on IS NULL OR arrived_on > transit_date
GROUP BY ALL
