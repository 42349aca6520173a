-- A period starts where a lead's status differs from the one before it.
WITH moments AS (SELECT lead_id, changed_at, min(status_id) AS status_id FROM lead_changes GROUP BY lead_id, changed_at),
starts AS (
    SELECT * FROM moments
    QUALIFY lag(status_id) OVER (PARTITION BY lead_id ORDER BY changed_at) IS DISTINCT FROM status_id)
SELECT lead_id, status_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY lead_id ORDER BY changed_at) AS valid_to
FROM starts
