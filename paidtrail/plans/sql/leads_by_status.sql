-- Distinct leads and amounts per status and closing reason.
with dl as (select distinct lead_id, amount, closing_reason, status_id from leads)
select status_id, closing_reason, count(distinct lead_id) as leads,
    cast(sum(amount) as bigint) as amount_total,
    coalesce(closing_reason = 'Успешно реализовано', false) or coalesce(status_id = 142, false) as is_purchase_rule
from dl
group by 1, 2
