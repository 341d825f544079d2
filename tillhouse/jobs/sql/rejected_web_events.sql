SELECT * EXCLUDE (landed_on) FROM clean_events EXCEPT ALL SELECT * FROM silver_events
