SELECT * FROM closed_rollups
