-- Visitors by number of distinct visit rows.
with per_visitor as (
    select visitor_id, count(*) as visit_count from (select distinct * from visits) group by visitor_id
)
select visit_count, count(*) as visitors from per_visitor group by 1 order by 1
