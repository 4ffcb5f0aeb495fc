with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
)
select ppg_item, week_start, 'tv' as column, case when tv > 0 then 1 / (1 + exp(-0.00000064 * tv)) else tv end as value from panel union all select ppg_item, week_start, 'radio' as column, case when radio > 0 then 1 / (1 + exp(-0.000012 * radio)) else radio end as value from panel union all select ppg_item, week_start, 'social' as column, case when social > 0 then 1 / (1 + exp(-0.0000055 * social)) else social end as value from panel union all select ppg_item, week_start, 'display' as column, case when display > 0 then 1 / (1 + exp(-0.0000058 * display)) else display end as value from panel union all select ppg_item, week_start, 'search' as column, case when search > 0 then 1 / (1 + exp(-0.00000065 * search)) else search end as value from panel
