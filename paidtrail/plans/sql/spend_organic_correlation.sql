-- Every pair of days that are up to two weeks apart, from a calendar without gaps.
WITH days AS (
    SELECT unnest(generate_series(min(visit_date)::DATE, max(visit_date)::DATE, INTERVAL 1 DAY))::DATE AS day FROM visits),
series AS (
    SELECT d.day,
           coalesce((SELECT sum(daily_spent) FROM vk_ads WHERE campaign_date::DATE = d.day), 0)
           + coalesce((SELECT sum(daily_spent) FROM ya_ads WHERE campaign_date::DATE = d.day), 0) AS spend,
           (SELECT count(DISTINCT visitor_id) FROM visits WHERE visit_date::DATE = d.day AND medium = 'organic') AS visitors
    FROM days d)
SELECT lag::BIGINT AS lag_days, count(b.day) AS day_pairs, corr(a.spend, b.visitors) AS correlation
FROM range(15) r(lag) LEFT JOIN series a ON true LEFT JOIN series b ON b.day = a.day + lag::INTEGER
WHERE b.day IS NOT NULL GROUP BY lag
