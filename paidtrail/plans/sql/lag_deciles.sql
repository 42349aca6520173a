-- Equal-count decile buckets of the lags.
with pairs as (
    select
        v.visitor_id,
        cast(v.visit_date as date) as visit_date,
        l.lead_id,
        cast(l.created_at as date) as created_at,
        cast(cast(l.created_at as date) - cast(v.visit_date as date) as bigint) as days_passed
    from visits as v
    inner join leads as l on v.visitor_id = l.visitor_id
    where l.closing_reason = 'Успешная продажа'
        and cast(v.visit_date as date) <= cast(l.created_at as date)
),
buckets as (
    select days_passed, ntile(10) over (order by days_passed) as bucket from pairs
)
select cast(bucket as bigint) as bucket, count(*) as pair_count,
    cast(min(days_passed) as bigint) as min_days, cast(max(days_passed) as bigint) as max_days
from buckets
group by 1
