SELECT * FROM daily_rollups
