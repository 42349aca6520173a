-- New against returning visitors per day.
with firsts as (
    select visitor_id, min(cast(visit_date as date)) as first_day
    from visits where visit_date is not null group by 1
),
days as (
    select distinct visitor_id, cast(visit_date as date) as visit_date from visits where visit_date is not null
)
select d.visit_date,
    count(*) filter (where d.visit_date = f.first_day) as new_visitors,
    count(*) filter (where d.visit_date > f.first_day) as returning_visitors
from days as d join firsts as f on d.visitor_id = f.visitor_id
group by 1
