-- Sales joined with every paid click before them; the latest one's smallest id counts.
WITH clicks AS (
    SELECT visitor_id, visit_date, source, medium, campaign,
           min(nullif(regexp_extract(landing_page, '[?&]click_ref=([^&#]*)', 1), '')) AS click_ref
    FROM visits WHERE medium <> 'organic' AND visit_date IS NOT NULL GROUP BY ALL),
sales AS (SELECT DISTINCT lead_id, visitor_id, created_at, coalesce(amount, 0) AS amount FROM leads
          WHERE status_id = 142 OR closing_reason = 'Успешно реализовано'),
latest AS (
    SELECT s.lead_id, s.amount, c.source, c.click_ref FROM sales s JOIN clicks c ON c.visitor_id = s.visitor_id AND c.visit_date <= s.created_at
    QUALIFY row_number() OVER (PARTITION BY s.lead_id ORDER BY visit_date DESC, source NULLS LAST, medium, campaign NULLS LAST) = 1),
closed AS (SELECT lead_id, max(changed_at) AS closed_at FROM lead_changes GROUP BY ALL)
SELECT CASE WHEN source IS NULL THEN '(none)' WHEN source ILIKE '%ya%' THEN 'Yandex'
            WHEN source ILIKE '%tg%' OR source ILIKE '%teleg%' THEN 'Telegram' WHEN source ILIKE '%vk%' THEN 'Vkontakte'
            WHEN source ILIKE '%facebook%' THEN 'Facebook' WHEN source ILIKE '%tw%' THEN 'Twitter'
            ELSE upper(source[1]) || source[2:] END AS network,
       click_ref, lead_id, closed_at, amount FROM latest LEFT JOIN closed USING (lead_id) WHERE click_ref IS NOT NULL
