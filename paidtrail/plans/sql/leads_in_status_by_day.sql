-- Every lead's status on every day of the log, then counts of stays and moves.
WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM lead_changes),
held AS (
    SELECT d.day, c.lead_id, arg_min(c.status_id, (-epoch_us(c.changed_at), c.status_id)) AS status_id
    FROM days d JOIN lead_changes c ON c.changed_at::DATE <= d.day GROUP BY ALL),
steps AS (
    SELECT t.day, t.status_id, 1 AS leads, (y.status_id IS DISTINCT FROM t.status_id)::INT AS moved_in, 0 AS moved_out
    FROM held t LEFT JOIN held y ON y.lead_id = t.lead_id AND y.day = t.day - 1
    UNION ALL
    SELECT t.day, y.status_id, 0, 0, 1 FROM held t JOIN held y ON y.lead_id = t.lead_id AND y.day = t.day - 1
    WHERE y.status_id <> t.status_id)
SELECT day, status_id, sum(leads)::BIGINT AS leads, sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out
FROM steps GROUP BY ALL
