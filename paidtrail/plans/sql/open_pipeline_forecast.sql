-- How leads that once had a status ended, and the leads that have it now.
WITH log AS (SELECT lead_id, changed_at, min(status_id) AS status_id FROM lead_changes GROUP BY ALL),
ended AS (SELECT lead_id, arg_max(status_id, changed_at) AS present FROM log GROUP BY ALL),
price AS (SELECT lead_id, any_value(coalesce(amount, 0)) AS amount FROM leads GROUP BY ALL),
past AS (
    SELECT s.status_id, count(*) AS past_leads, count(*) FILTER (present = 142) AS past_won,
           coalesce(sum(amount) FILTER (present = 142), 0) AS earned
    FROM (SELECT DISTINCT lead_id, status_id FROM log) s JOIN ended USING (lead_id) LEFT JOIN price USING (lead_id)
    WHERE present IN (142, 143) GROUP BY ALL)
SELECT o.status_id, o.n AS open_leads, coalesce(past_leads, 0) AS past_leads, coalesce(past_won, 0) AS past_won,
       past_won / past_leads AS win_rate, (o.n * earned / past_leads)::DOUBLE AS expected_revenue
FROM (SELECT present AS status_id, count(*) AS n FROM ended WHERE present NOT IN (142, 143) GROUP BY ALL) o
LEFT JOIN past USING (status_id)
