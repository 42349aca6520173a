-- Every visit and won lead pair of a visitor with the lag in days.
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
)
select * from pairs
