-- Follows all walks from every page move by move, until what is left of them is negligible.
WITH RECURSIVE chain AS MATERIALIZED (
    WITH staging_events AS (FROM main.staging_events WHERE level = 'free') FROM {{page_transitions}}
),
pages AS (SELECT from_page AS page, sum(moves)::BIGINT AS visits FROM chain GROUP BY from_page),
walks (page, at_page, likelihood) AS (
    SELECT page, page, 1::DOUBLE FROM pages
    UNION ALL
    SELECT page, to_page, sum(likelihood * share)
    FROM walks JOIN chain ON from_page = at_page
    WHERE at_page <> 'SubmitUpgrade' AND likelihood > 1e-18
    GROUP BY page, to_page
)
SELECT page, visits, coalesce(fsum(likelihood) FILTER (at_page = 'SubmitUpgrade'), 0) AS chance
FROM pages JOIN walks USING (page)
GROUP BY page, visits
