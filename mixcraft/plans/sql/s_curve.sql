with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
al as (select ppg_item, round_even(quantile_cont(tv, 0.9), 2) as a_tv, round_even(quantile_cont(radio, 0.9), 2) as a_radio, round_even(quantile_cont(social, 0.9), 2) as a_social, round_even(quantile_cont(display, 0.9), 2) as a_display, round_even(quantile_cont(search, 0.9), 2) as a_search from panel group by 1)
select p.ppg_item, p.week_start, 'tv' as column, a_tv as alpha, a_tv * (1 - exp(-0.00000064 * p.tv)) as value from panel p join al using (ppg_item) union all select p.ppg_item, p.week_start, 'radio' as column, a_radio as alpha, a_radio * (1 - exp(-0.000012 * p.radio)) as value from panel p join al using (ppg_item) union all select p.ppg_item, p.week_start, 'social' as column, a_social as alpha, a_social * (1 - exp(-0.0000055 * p.social)) as value from panel p join al using (ppg_item) union all select p.ppg_item, p.week_start, 'display' as column, a_display as alpha, a_display * (1 - exp(-0.0000058 * p.display)) as value from panel p join al using (ppg_item) union all select p.ppg_item, p.week_start, 'search' as column, a_search as alpha, a_search * (1 - exp(-0.00000065 * p.search)) as value from panel p join al using (ppg_item)
