-- Distinct leads per creation day.
select cast(created_at as date) as creation_date, count(distinct lead_id) as leads_count
from leads group by 1 order by 1
