-- Ad days whose spend breaks from the ad's spend on the preceding seven
-- calendar days: at least three such days with a spend, more than three
-- standard deviations and more than half the mean away from their mean.
with tagged as (
    select 'vk_ads' as feed, ad_id, campaign_date, daily_spent from vk_ads
    union all
    select 'ya_ads' as feed, ad_id, campaign_date, daily_spent from ya_ads
),
per_day as (
    select feed, ad_id, cast(campaign_date as date) as campaign_date,
        sum(daily_spent) as daily_spent, count(*) as entries
    from tagged
    group by 1, 2, 3
),
baseline as (
    select *,
        count(daily_spent) over w as baseline_days,
        sum(cast(daily_spent as double)) over w as s,
        sum(cast(daily_spent as double) * cast(daily_spent as double)) over w as q
    from per_day
    window w as (partition by feed, ad_id order by campaign_date - date '1970-01-01'
                 range between 7 preceding and 1 preceding)
),
scored as (
    select *,
        cast(baseline_days as double) * cast(daily_spent as double) - s as gap,
        cast(baseline_days as double) * q - s * s as spread
    from baseline
)
select feed, ad_id, campaign_date, cast(daily_spent as bigint) as daily_spent, entries, baseline_days,
    s / baseline_days as baseline_mean,
    sqrt(greatest(spread, 0.0)) / baseline_days as baseline_stddev,
    gap / baseline_days as deviation
from scored
where baseline_days >= 3 and daily_spent is not null
    and gap * gap > 9.0 * spread
    and abs(gap) > 0.5 * abs(s)
order by feed, ad_id, campaign_date
