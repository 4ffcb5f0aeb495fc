with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
)
select ppg_item, week_start, 'tv' as column, 1 as lag, coalesce(lag(tv, 1) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'tv' as column, 2 as lag, coalesce(lag(tv, 2) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'tv' as column, 3 as lag, coalesce(lag(tv, 3) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'radio' as column, 1 as lag, coalesce(lag(radio, 1) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'radio' as column, 2 as lag, coalesce(lag(radio, 2) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'radio' as column, 3 as lag, coalesce(lag(radio, 3) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'social' as column, 1 as lag, coalesce(lag(social, 1) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'social' as column, 2 as lag, coalesce(lag(social, 2) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'social' as column, 3 as lag, coalesce(lag(social, 3) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'display' as column, 1 as lag, coalesce(lag(display, 1) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'display' as column, 2 as lag, coalesce(lag(display, 2) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'display' as column, 3 as lag, coalesce(lag(display, 3) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'search' as column, 1 as lag, coalesce(lag(search, 1) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'search' as column, 2 as lag, coalesce(lag(search, 2) over (partition by ppg_item order by week_start), 0)::double as value from panel union all select ppg_item, week_start, 'search' as column, 3 as lag, coalesce(lag(search, 3) over (partition by ppg_item order by week_start), 0)::double as value from panel
