SELECT * FROM payment_records
