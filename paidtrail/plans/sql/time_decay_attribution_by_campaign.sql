-- Each lead split over the distinct paid visits at or before it, per UTM key,
-- by weights that halve for every seven days between the visit and the lead.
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
    select l.lead_id, l.amount, l.status_id, t.source, t.medium, t.campaign,
        power(2.0, -(epoch(l.created_at) - epoch(t.visit_date)) / (7 * 86400.0)) as w
    from leads_once as l
    join touches as t on t.visitor_id = l.visitor_id and t.visit_date <= l.created_at
),
shares as (
    select *, w / sum(w) over (partition by lead_id) as share
    from pairs
)
select
    source as utm_source, medium as utm_medium, campaign as utm_campaign,
    sum(share) as lead_credit,
    sum(case when status_id = 142 then share else 0.0::double end) as purchase_credit,
    sum(coalesce(amount, 0)::double * share) as revenue_credit
from shares
group by 1, 2, 3
having sum(share) > 0
order by revenue_credit desc, utm_source, utm_medium, utm_campaign
