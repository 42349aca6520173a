-- For each sale of a cohort, adds up the sales that closed no later after their click.
WITH spend AS (
    SELECT date_trunc('week', campaign_date)::DATE AS cohort_week, utm_source, sum(daily_spent)::BIGINT AS spend
    FROM (SELECT campaign_date, utm_source, daily_spent FROM vk_ads UNION ALL SELECT campaign_date, utm_source, daily_spent FROM ya_ads)
    GROUP BY ALL HAVING sum(daily_spent) > 0),
newest AS (
    SELECT lead_id, status_id, changed_at FROM lead_changes
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, status_id) = 1),
sales AS (
    SELECT l.lead_id, coalesce(l.amount, 0) AS amount, n.changed_at::DATE - v.visit_date::DATE AS lag,
           date_trunc('week', v.visit_date)::DATE AS cohort_week, v.source AS utm_source
    FROM (SELECT DISTINCT lead_id, visitor_id, created_at, amount FROM leads) l
    JOIN newest n ON n.lead_id = l.lead_id AND n.status_id = 142
    JOIN visits v ON v.visitor_id = l.visitor_id AND v.visit_date <= l.created_at AND v.medium <> 'organic'
    QUALIFY row_number() OVER (PARTITION BY l.lead_id ORDER BY v.visit_date DESC, v.source NULLS LAST, v.medium, v.campaign NULLS LAST) = 1),
reached AS (
    SELECT a.cohort_week, a.utm_source, a.lag, (
        SELECT sum(b.amount) FROM sales b
        WHERE b.cohort_week = a.cohort_week AND b.utm_source = a.utm_source AND b.lag <= a.lag) AS earned
    FROM sales a)
SELECT s.cohort_week, s.utm_source, s.spend,
       (SELECT count(*) FROM sales a WHERE a.cohort_week = s.cohort_week AND a.utm_source = s.utm_source) AS sales,
       (SELECT coalesce(sum(amount), 0)::BIGINT FROM sales a WHERE a.cohort_week = s.cohort_week AND a.utm_source = s.utm_source) AS revenue,
       (SELECT min(lag)::BIGINT FROM reached r WHERE r.cohort_week = s.cohort_week AND r.utm_source = s.utm_source AND r.earned >= s.spend) AS payback_days
FROM spend s
