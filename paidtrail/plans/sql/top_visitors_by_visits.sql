-- Twenty heaviest visitors by visit rows.
select visitor_id, count(*) as visits,
    count(*) filter (where medium is not null and medium <> 'organic') as paid_visits,
    count(*) / (select count(*) from visits) as share
from visits
group by visitor_id
order by visits desc, visitor_id asc
limit 20
