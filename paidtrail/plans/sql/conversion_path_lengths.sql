-- Leads by the number of distinct paid visit rows of their visitor at or before the lead.
with leads_once as (
    select lead_id, any_value(visitor_id) as visitor_id, any_value(created_at) as created_at,
        any_value(amount) as amount, any_value(status_id) as status_id
    from leads
    where lead_id is not null and visitor_id is not null
    group by lead_id
),
touches as (
    select distinct *
    from visits
    where medium is not null and medium <> 'organic' and visit_date is not null
),
per_lead as (
    select l.lead_id, l.amount, l.status_id, count(t.visitor_id) as k
    from leads_once as l
    left join touches as t on t.visitor_id = l.visitor_id and t.visit_date <= l.created_at
    where l.created_at is not null
    group by l.lead_id, l.amount, l.status_id
)
select
    cast(k as bigint) as path_length,
    count(*) as leads,
    count(*) filter (where status_id = 142) as won_leads,
    cast(coalesce(sum(amount) filter (where status_id = 142), 0) as bigint) as won_revenue
from per_lead
group by k
order by k
