-- Exact ranks over all closed leads of a learning format and outcome.
WITH newest AS (
    SELECT lead_id, status_id, changed_at FROM lead_changes
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, status_id) = 1),
closed AS (
    SELECT l.learning_format, if(n.status_id = 142, 'won', 'lost') AS outcome,
           n.changed_at::DATE - l.created_at::DATE AS days
    FROM (SELECT DISTINCT lead_id, learning_format, created_at FROM leads) l JOIN newest n USING (lead_id)
    WHERE n.status_id IN (142, 143)),
sorted AS (SELECT learning_format, outcome, list(days ORDER BY days) AS d FROM closed GROUP BY ALL)
SELECT learning_format, outcome, len(d)::BIGINT AS leads, list_avg(d) AS avg_days,
       d[(len(d) + 1) // 2]::BIGINT AS median_days, d[(9 * len(d) + 9) // 10]::BIGINT AS p90_days
FROM sorted
