SELECT * FROM clean_shipments EXCEPT ALL SELECT * FROM silver_shipments
