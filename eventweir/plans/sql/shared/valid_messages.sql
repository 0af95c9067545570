-- The valid records among the live messages.
SELECT * FROM valid_inputs WHERE source = 'live'
