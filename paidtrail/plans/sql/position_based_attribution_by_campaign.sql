-- Each lead credited by position over the distinct paid visits at or before it,
-- per UTM key: 0.4 to the first, 0.4 to the last and 0.2 split over the others
-- when there are three or more; halves for two; all of it for one.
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
        count(*) over (partition by l.lead_id) as k,
        row_number() over (partition by l.lead_id
            order by t.visit_date asc, t.source asc nulls last, t.medium asc nulls last,
                t.campaign asc nulls last) as from_first,
        row_number() over (partition by l.lead_id
            order by t.visit_date desc, t.source asc nulls last, t.medium asc nulls last,
                t.campaign asc nulls last) as from_last
    from leads_once as l
    join touches as t on t.visitor_id = l.visitor_id and t.visit_date <= l.created_at
),
shares as (
    select *,
        case when k >= 3 then 0.2::double / (k - 2) else 0.0::double end
        + case when from_first = 1 then (case when k >= 3 then 0.4::double else 0.5::double end)
               - (case when k >= 3 then 0.2::double / (k - 2) else 0.0::double end) else 0.0::double end
        + case when from_last = 1 then (case when k >= 3 then 0.4::double else 0.5::double end)
               - (case when k >= 3 then 0.2::double / (k - 2) else 0.0::double end) else 0.0::double end
        as share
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
