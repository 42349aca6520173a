-- Each lead split equally over the distinct paid visits at or before it, per UTM key.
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
pairs as (
    select l.lead_id, l.amount, l.status_id, t.source, t.medium, t.campaign
    from leads_once as l
    join touches as t on t.visitor_id = l.visitor_id and t.visit_date <= l.created_at
),
k as (
    select lead_id, count(*) as k from pairs group by lead_id
)
select
    p.source as utm_source, p.medium as utm_medium, p.campaign as utm_campaign,
    sum(1.0::double / k.k) as lead_credit,
    sum(case when p.status_id = 142 then 1.0::double / k.k else 0.0::double end) as purchase_credit,
    sum(coalesce(p.amount, 0)::double / k.k) as revenue_credit
from pairs as p
join k on p.lead_id = k.lead_id
group by 1, 2, 3
