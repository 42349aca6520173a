-- Leads the visitor mart does not credit, with the first reason that applies.
with paid as (
    select * from visits where medium is not null and medium <> 'organic'
),
joined as (
    select
        p.visitor_id, p.visit_date, p.source, p.medium, p.campaign,
        l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
        row_number() over (
            partition by p.visitor_id
            order by p.visit_date desc nulls first, p.source asc nulls last, p.medium asc nulls last,
                p.campaign asc nulls last, l.created_at asc nulls last, l.lead_id asc nulls last
        ) as rn
    from paid as p
    left join leads as l
        on p.visitor_id = l.visitor_id and p.visit_date <= l.created_at
),
sales as (
    select
        visitor_id, visit_date as visit_date, source as utm_source, medium as utm_medium,
        campaign as utm_campaign, lead_id, created_at, amount, closing_reason, status_id
    from joined
    where rn = 1
),
dl as (select distinct lead_id, visitor_id, amount, created_at, status_id from leads),
winner as (
    select visitor_id, visit_date from joined where rn = 1
)
select dl.lead_id, dl.visitor_id, dl.amount, dl.status_id,
    case
        when dl.visitor_id is null
            or not exists (select 1 from visits as v where v.visitor_id = dl.visitor_id) then 'no_visitor'
        when not exists (select 1 from winner as w where w.visitor_id = dl.visitor_id) then 'no_paid_visit'
        when (select w.visit_date from winner as w where w.visitor_id = dl.visitor_id) is null
            or (select w.visit_date from winner as w where w.visitor_id = dl.visitor_id) > dl.created_at
            then 'before_last_paid_click'
        else 'other_lead_credited'
    end as reason
from dl
where dl.lead_id not in (select lead_id from sales where lead_id is not null)
