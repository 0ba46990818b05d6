-- The rows of the next batch that the history does not have, with their own repeats.
FROM new_events AS delivered
WHERE NOT EXISTS (FROM main.staging_events AS earlier WHERE earlier IS NOT DISTINCT FROM delivered)
