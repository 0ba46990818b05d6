WITH members AS (
    SELECT userid, date_trunc('week', epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_week
    FROM staging_events WHERE userid <> '' AND registration IS NOT NULL GROUP BY userid
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM members)
SELECT
    cohort_week, ((epoch_ms(ts)::DATE - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
    count(DISTINCT userid) AS active, active / cohort_size AS retention
FROM sized JOIN {{play_events}} USING (userid)
WHERE epoch_ms(ts)::DATE >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
