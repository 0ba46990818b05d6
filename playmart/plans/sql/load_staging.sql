SELECT table_name, count(source) AS row_count
FROM unnest(['staging_events', 'staging_songs', 'staging_events_quarantine', 'staging_songs_quarantine'])
    AS tables (table_name)
LEFT JOIN {{checked_records}} ON table_name = 'staging_' || source || if(reason IS NULL, '', '_quarantine')
GROUP BY table_name
