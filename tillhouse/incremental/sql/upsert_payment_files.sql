WITH cleaned AS (
    SELECT payment_id, order_id, customer_id,
           CASE WHEN regexp_full_match(trim(payment_ts, ' '), (SELECT pattern FROM iso_time)) THEN
               timezone('UTC', try_cast(regexp_replace(regexp_replace(trim(payment_ts, ' '),
                   '^.{10}$', '\0 00:00:00'), '^.{19}[.0-9]*$', '\0Z') AS TIMESTAMPTZ))
           END AS payment_ts,
           amount,
           upper(replace(trim(currency, ' '), 'ß', 'SS')) AS currency,
           upper(replace(trim(payment_method, ' '), 'ß', 'SS')) AS payment_method,
           upper(replace(trim(payment_status, ' '), 'ß', 'SS')) AS payment_status,
           transaction_ref, file_id, line_no
    FROM payment_records
),
winners AS (
    SELECT * EXCLUDE (line_no) FROM cleaned
    WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND payment_ts IS NOT NULL
      AND amount > 0
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM silver_payments WHERE payment_id NOT IN (SELECT payment_id FROM winners)
