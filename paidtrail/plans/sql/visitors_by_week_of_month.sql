-- Distinct visitors per seven-day block of the month.
select cast(cast(floor((day(visit_date) - 1) / 7) + 1 as bigint) as varchar) as week_of_month,
    count(distinct visitor_id) as visitor_count
from visits group by 1 order by 1 nulls last
