-- Daily spend and attributed revenue with running totals.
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
spend as (
    select cast(campaign_date as date) as day, cast(coalesce(sum(daily_spent), 0) as bigint) as spend
    from (select campaign_date, daily_spent from vk_ads union all select campaign_date, daily_spent from ya_ads)
    group by 1
),
revenue as (
    select cast(visit_date as date) as day, cast(coalesce(sum(amount), 0) as bigint) as revenue
    from sales where visit_date is not null group by 1
),
days as (
    select coalesce(s.day, r.day) as day, coalesce(s.spend, 0) as spend, coalesce(r.revenue, 0) as revenue
    from spend as s full join revenue as r on s.day = r.day
)
select day, spend, revenue,
    cast(sum(spend) over (order by day) as bigint) as cum_spend,
    cast(sum(revenue) over (order by day) as bigint) as cum_revenue
from days
order by day
