-- One row per lead_id (copies of a lead are identical).
select distinct lead_id, visitor_id, amount, created_at, closing_reason, status_id, learning_format
from leads
