-- Looks for a later lead of the visitor from every single visit.
WITH entries AS (SELECT *, split_part(landing_page, '?', 1) AS page FROM visits),
found AS (
    SELECT e.page, e.visitor_id, bool_or(l.lead_id IS NOT NULL) AS has_lead,
           coalesce(bool_or(l.closing_reason = 'Успешно реализовано' OR l.status_id = 142), false) AS has_purchase
    FROM entries e LEFT JOIN leads l ON l.visitor_id = e.visitor_id AND l.created_at >= e.visit_date
    GROUP BY ALL),
visited AS (SELECT page, count(*) AS visits FROM entries GROUP BY page)
SELECT f.page, any_value(v.visits) AS visits, count(f.visitor_id) AS visitors,
       count(*) FILTER (has_lead) AS with_lead, count(*) FILTER (has_purchase) AS with_purchase
FROM found f JOIN visited v ON v.page IS NOT DISTINCT FROM f.page GROUP BY f.page
