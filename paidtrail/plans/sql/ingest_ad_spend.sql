-- Both spend feeds stacked, each row tagged with its feed.
select 'vk_ads' as feed, ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content,
    campaign_date, daily_spent
from vk_ads
union all
select 'ya_ads' as feed, ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content,
    campaign_date, daily_spent
from ya_ads
