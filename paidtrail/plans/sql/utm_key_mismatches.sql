-- Compares every paid key that has no spend with all keys that have some.
WITH spent AS (SELECT utm_source, utm_medium, utm_campaign FROM vk_ads UNION SELECT utm_source, utm_medium, utm_campaign FROM ya_ads),
written AS (
    SELECT source, medium, campaign, count(*) AS visits, count(DISTINCT visitor_id) AS visitors FROM visits
    WHERE medium <> 'organic' AND source IS NOT NULL AND campaign IS NOT NULL GROUP BY ALL)
SELECT w.source, w.medium, w.campaign, s.utm_source AS spend_source, s.utm_medium AS spend_medium,
       s.utm_campaign AS spend_campaign, w.visits, w.visitors
FROM written w JOIN spent s ON lower(trim(w.source)) = lower(trim(s.utm_source))
    AND lower(trim(w.medium)) = lower(trim(s.utm_medium)) AND lower(trim(w.campaign)) = lower(trim(s.utm_campaign))
WHERE (w.source, w.medium, w.campaign) NOT IN (FROM spent)
QUALIFY row_number() OVER (PARTITION BY w.source, w.medium, w.campaign ORDER BY s.utm_source, s.utm_medium, s.utm_campaign) = 1
