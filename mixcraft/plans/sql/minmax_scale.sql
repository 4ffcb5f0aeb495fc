with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
weeks as (select distinct week_start from panel),
cut as (select week_start, row_number() over (order by week_start desc) as rn, count(*) over () as p from weeks),
sp as (select week_start, case when rn <= ceil(0.2 * p) then 'test' else 'train' end as split from cut),
j as (select p.*, sp.split from panel p join sp using (week_start)),
b as (select min(tv) as lo_tv, max(tv) as hi_tv, min(radio) as lo_radio, max(radio) as hi_radio, min(social) as lo_social, max(social) as hi_social, min(display) as lo_display, max(display) as hi_display, min(search) as lo_search, max(search) as hi_search, min(acv_distribution) as lo_acv_distribution, max(acv_distribution) as hi_acv_distribution, min(avg_price) as lo_avg_price, max(avg_price) as hi_avg_price, min(promo_depth) as lo_promo_depth, max(promo_depth) as hi_promo_depth from j where split = 'train')
select ppg_item, week_start, split,
  case when tv is null then null when hi_tv = lo_tv then 0.0 else (tv - lo_tv) / (hi_tv - lo_tv) end as tv, case when radio is null then null when hi_radio = lo_radio then 0.0 else (radio - lo_radio) / (hi_radio - lo_radio) end as radio, case when social is null then null when hi_social = lo_social then 0.0 else (social - lo_social) / (hi_social - lo_social) end as social, case when display is null then null when hi_display = lo_display then 0.0 else (display - lo_display) / (hi_display - lo_display) end as display, case when search is null then null when hi_search = lo_search then 0.0 else (search - lo_search) / (hi_search - lo_search) end as search, case when acv_distribution is null then null when hi_acv_distribution = lo_acv_distribution then 0.0 else (acv_distribution - lo_acv_distribution) / (hi_acv_distribution - lo_acv_distribution) end as acv_distribution, case when avg_price is null then null when hi_avg_price = lo_avg_price then 0.0 else (avg_price - lo_avg_price) / (hi_avg_price - lo_avg_price) end as avg_price, case when promo_depth is null then null when hi_promo_depth = lo_promo_depth then 0.0 else (promo_depth - lo_promo_depth) / (hi_promo_depth - lo_promo_depth) end as promo_depth
from j, b
