-- Distinct visitors per dd-mm-yyyy label.
select strftime(visit_date, '%d-%m-%Y') as visit_date, count(distinct visitor_id) as visitor_count
from visits group by 1 order by 1 nulls last
