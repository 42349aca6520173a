-- Pairs every lead with all earlier clicks of its visitor and joins their channels.
WITH once AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount, closing_reason, status_id FROM leads),
labelled AS (
    SELECT DISTINCT visitor_id, visit_date,
           CASE WHEN source IS NULL THEN '(none)' WHEN source ILIKE '%ya%' THEN 'Yandex'
                WHEN source ILIKE '%tg%' OR source ILIKE '%teleg%' THEN 'Telegram' WHEN source ILIKE '%vk%' THEN 'Vkontakte'
                WHEN source ILIKE '%facebook%' THEN 'Facebook' WHEN source ILIKE '%tw%' THEN 'Twitter'
                ELSE upper(source[1]) || source[2:] END AS label
    FROM visits WHERE medium <> 'organic'),
steps AS (
    SELECT lead_id, label, visit_date FROM once JOIN labelled USING (visitor_id) WHERE visit_date <= created_at
    QUALIFY lag(label) OVER (PARTITION BY lead_id ORDER BY visit_date, label) IS DISTINCT FROM label),
paths AS (SELECT lead_id, string_agg(label, ' > ' ORDER BY visit_date, label) AS path FROM steps GROUP BY lead_id)
SELECT path, count(*) AS leads,
       count(*) FILTER (closing_reason = 'Успешно реализовано' OR status_id = 142) AS purchases,
       coalesce(sum(amount), 0)::BIGINT AS revenue
FROM paths JOIN once USING (lead_id) GROUP BY path
