-- Distinct visitors per weekday, Sunday = 0.
with weekly as (
    select cast(dayofweek(visit_date) as bigint) as day_of_week, count(distinct visitor_id) as visitor_count
    from visits group by 1
)
select day_of_week, visitor_count,
    case day_of_week
        when 1 then '1.Monday' when 2 then '2.Tuesday' when 3 then '3.Wednesday'
        when 4 then '4.Thursday' when 5 then '5.Friday' when 6 then '6.Saturday'
        when 0 then '7.Sunday'
    end as day_name
from weekly order by 1 nulls last
