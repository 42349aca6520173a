-- Per-feed daily spend stacked without merging.
with costs as (
    select 'vk_ads' as feed, cast(campaign_date as date) as campaign_date, utm_source, utm_medium,
        utm_campaign, cast(sum(daily_spent) as bigint) as daily_spent
    from vk_ads
    group by 1, 2, 3, 4, 5
    union all
    select 'ya_ads' as feed, cast(campaign_date as date) as campaign_date, utm_source, utm_medium,
        utm_campaign, cast(sum(daily_spent) as bigint) as daily_spent
    from ya_ads
    group by 1, 2, 3, 4, 5
)
select campaign_date, utm_source, utm_medium, utm_campaign, daily_spent from costs order by campaign_date
