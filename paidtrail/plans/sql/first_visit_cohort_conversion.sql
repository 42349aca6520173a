-- Weekly first-visit cohorts with later leads and purchases.
with firsts as (
    select visitor_id, min(visit_date) as first_visit
    from visits where visit_date is not null group by 1
)
select cast(date_trunc('week', f.first_visit) as date) as cohort_week,
    count(*) as visitors,
    count(*) filter (where exists (
        select 1 from leads as l where l.visitor_id = f.visitor_id and l.created_at >= f.first_visit
    )) as with_lead,
    count(*) filter (where exists (
        select 1 from leads as l
        where l.visitor_id = f.visitor_id and l.created_at >= f.first_visit and l.status_id = 142
    )) as with_purchase
from firsts as f
group by 1
