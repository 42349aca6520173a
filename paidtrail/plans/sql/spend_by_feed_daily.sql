-- Spend, entries and distinct ads per feed and day.
with tagged as (
    select 'vk_ads' as feed, * from vk_ads
    union all
    select 'ya_ads' as feed, * from ya_ads
)
select feed, cast(campaign_date as date) as campaign_date, count(*) as entries,
    count(distinct ad_id) as ads, cast(sum(daily_spent) as bigint) as spend,
    count(*) filter (where daily_spent is null) as null_entries
from tagged
group by 1, 2
