-- All rows against distinct rows per raw table.
select 'visits' as table_name, (select count(*) from visits) as row_count,
    (select count(*) from (select distinct * from visits)) as distinct_rows,
    (select count(*) from visits) - (select count(*) from (select distinct * from visits)) as repeated_rows
union all
select 'leads', (select count(*) from leads), (select count(*) from (select distinct * from leads)),
    (select count(*) from leads) - (select count(*) from (select distinct * from leads))
union all
select 'vk_ads', (select count(*) from vk_ads), (select count(*) from (select distinct * from vk_ads)),
    (select count(*) from vk_ads) - (select count(*) from (select distinct * from vk_ads))
union all
select 'ya_ads', (select count(*) from ya_ads), (select count(*) from (select distinct * from ya_ads)),
    (select count(*) from ya_ads) - (select count(*) from (select distinct * from ya_ads))
