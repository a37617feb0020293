SELECT * EXCLUDE (arrived_ms, batch_ms) FROM fed
