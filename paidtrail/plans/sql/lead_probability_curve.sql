-- Every day with a lead joined with the visitors who are still at risk on it.
WITH clicks AS (
    SELECT visitor_id, visit_date, source FROM visits WHERE medium <> 'organic' AND visit_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date, source NULLS LAST) = 1),
last_day AS (SELECT greatest((SELECT max(visit_date) FROM visits), (SELECT max(created_at) FROM leads))::DATE AS d),
visitors AS (
    SELECT visitor_id, source, count(created_at) > 0 AS has_lead,
           coalesce(min(created_at)::DATE, any_value(d)) - any_value(visit_date)::DATE AS days
    FROM clicks c CROSS JOIN last_day LEFT JOIN leads l USING (visitor_id)
    WHERE created_at IS NULL OR created_at >= visit_date GROUP BY ALL
    UNION ALL
    SELECT visitor_id, source, false, d - visit_date::DATE FROM clicks CROSS JOIN last_day
    WHERE visitor_id IN (SELECT visitor_id FROM leads)
      AND NOT EXISTS (FROM leads l WHERE l.visitor_id = clicks.visitor_id AND l.created_at >= clicks.visit_date)),
steps AS (
    SELECT e.source, e.days, e.leads, count(*) AS at_risk
    FROM (SELECT source, days, count(*) AS leads FROM visitors WHERE has_lead GROUP BY ALL) e
    JOIN visitors v ON v.source IS NOT DISTINCT FROM e.source AND v.days >= e.days GROUP BY ALL)
SELECT source AS utm_source, days::BIGINT AS days, leads, at_risk,
       1 - product(1 - leads / at_risk) OVER (PARTITION BY source ORDER BY days) AS lead_share
FROM steps
