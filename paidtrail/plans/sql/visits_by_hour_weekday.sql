-- Visit rows, distinct visitors and paid visits per weekday and hour.
select cast(dayofweek(visit_date) as bigint) as day_of_week, cast(hour(visit_date) as bigint) as hour,
    count(*) as visits, count(distinct visitor_id) as visitors,
    count(*) filter (where medium is not null and medium <> 'organic') as paid_visits
from visits
where visit_date is not null
group by 1, 2
