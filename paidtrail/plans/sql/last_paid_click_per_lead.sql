-- Every lead with its visitor's latest paid visit at or before it; the visitor
-- mart credits the first lead after a visitor's very last click.
WITH once AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount, closing_reason, status_id FROM leads),
clicks AS (SELECT * FROM visits WHERE medium <> 'organic'),
ranked AS (
    SELECT o.lead_id, c.visit_date, c.source, c.medium, c.campaign,
           row_number() OVER (PARTITION BY o.lead_id ORDER BY c.visit_date DESC, c.source NULLS LAST, c.medium, c.campaign NULLS LAST) AS n
    FROM once o JOIN clicks c ON c.visitor_id = o.visitor_id AND c.visit_date <= o.created_at),
final_click AS (SELECT visitor_id, max(coalesce(visit_date, TIMESTAMP '9999-01-01')) AS at FROM clicks GROUP BY visitor_id),
credited AS (
    SELECT o.lead_id, row_number() OVER (PARTITION BY o.visitor_id ORDER BY o.created_at, o.lead_id) AS n
    FROM once o JOIN final_click f ON f.visitor_id = o.visitor_id AND f.at <= o.created_at)
SELECT o.lead_id, o.visitor_id, o.created_at, o.amount, o.closing_reason, o.status_id, r.visit_date,
       r.source AS utm_source, r.medium AS utm_medium, r.campaign AS utm_campaign, c.lead_id IS NOT NULL AS in_visitor_mart
FROM once o
LEFT JOIN ranked r ON r.lead_id = o.lead_id AND r.n = 1
LEFT JOIN credited c ON c.lead_id = o.lead_id AND c.n = 1
