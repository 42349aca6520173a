-- Each click joined with all later leads of its visitor, of which the first is kept.
WITH clicks AS (SELECT DISTINCT * FROM visits WHERE medium <> 'organic' AND visit_date IS NOT NULL),
numbered AS (SELECT *, row_number() OVER () AS click, visit_date::DATE AS day FROM clicks),
spend AS (
    SELECT campaign_date::DATE AS day, utm_source AS source, utm_medium AS medium, utm_campaign AS campaign, sum(daily_spent) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY ALL),
priced AS (
    SELECT n.click, n.visitor_id, n.visit_date,
           coalesce(spent / count(*) OVER (PARTITION BY day, source, medium, campaign), 0) AS cost
    FROM numbered n LEFT JOIN spend USING (day, source, medium, campaign)),
sales AS (SELECT DISTINCT lead_id, visitor_id, status_id, amount, created_at FROM leads),
owned AS (
    SELECT click, any_value(cost) AS cost, arg_min(lead_id, (created_at, lead_id)) AS lead_id
    FROM priced p JOIN sales s ON s.visitor_id = p.visitor_id AND s.created_at >= p.visit_date GROUP BY click)
SELECT s.lead_id, s.visitor_id, s.status_id, s.amount, count(click) AS clicks, coalesce(sum(cost), 0)::DOUBLE AS ad_cost
FROM sales s LEFT JOIN owned USING (lead_id) GROUP BY ALL
