SELECT * EXCLUDE (landed_on) FROM web_events
