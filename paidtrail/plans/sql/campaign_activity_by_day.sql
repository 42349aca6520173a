-- Distinct visitors and campaigns per day among vk- or yandex-like sources.
select cast(visit_date as date) as visit_date, count(distinct visitor_id) as visitor_count,
    count(distinct campaign) as campaign_count
from visits
where source ilike '%vk%' or source ilike '%ya%'
group by 1 order by 1 nulls last
