-- Distinct leads, won leads and won revenue per learning format.
with dl as (select distinct lead_id, amount, status_id, learning_format from leads)
select learning_format, count(distinct lead_id) as leads,
    count(*) filter (where status_id = 142) as won,
    cast(coalesce(sum(amount) filter (where status_id = 142), 0) as bigint) as revenue
from dl
group by 1
