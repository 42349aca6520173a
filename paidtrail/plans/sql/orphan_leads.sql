-- Leads whose visitor never appears in visits.
select distinct l.lead_id, l.visitor_id, l.amount, l.created_at, l.closing_reason, l.status_id
from leads as l
where l.visitor_id is null
    or not exists (select 1 from visits as v where v.visitor_id = l.visitor_id)
