SELECT * FROM silver_shipments
