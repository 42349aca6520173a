-- Distinct visitors per non-NULL day of visit.
select cast(visit_date as date) as visit_date, count(distinct visitor_id) as visitor_count
from visits
where visit_date is not null
group by 1
