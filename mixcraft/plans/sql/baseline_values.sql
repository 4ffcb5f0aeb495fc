with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
stats as (select min(tv) as s_tv, 0.0 as s_radio, 0.0 as s_social, quantile_cont(display, 0.5) as s_display, avg(search) as s_search, avg(avg_price) as s_avg_price, (select v from (select promo_depth as v, count(*) as n from panel where promo_depth is not null group by 1) order by n desc, v asc limit 1) as s_promo_depth, max(holiday_flag) as s_holiday_flag from panel),
long as (
  select ppg_item, week_start, 'tv' as variable, tv::double as actual, s_tv::double as baseline from panel, stats union all select ppg_item, week_start, 'radio' as variable, radio::double as actual, s_radio::double as baseline from panel, stats union all select ppg_item, week_start, 'social' as variable, social::double as actual, s_social::double as baseline from panel, stats union all select ppg_item, week_start, 'display' as variable, display::double as actual, s_display::double as baseline from panel, stats union all select ppg_item, week_start, 'search' as variable, search::double as actual, s_search::double as baseline from panel, stats union all select ppg_item, week_start, 'avg_price' as variable, avg_price::double as actual, s_avg_price::double as baseline from panel, stats union all select ppg_item, week_start, 'acv_distribution' as variable, acv_distribution::double as actual, acv_distribution::double as baseline from panel, stats union all select ppg_item, week_start, 'promo_depth' as variable, promo_depth::double as actual, s_promo_depth::double as baseline from panel, stats union all select ppg_item, week_start, 'holiday_flag' as variable, holiday_flag::double as actual, s_holiday_flag::double as baseline from panel, stats
)
select * from long
