with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
l as (
  select ppg_item, units_sold as y, "column", value
  from (select ppg_item, units_sold, sales_dollars::double as sales_dollars, avg_price::double as avg_price, competitor_price::double as competitor_price, acv_distribution::double as acv_distribution, promo_depth::double as promo_depth, holiday_flag::double as holiday_flag, tv::double as tv, radio::double as radio, social::double as social, display::double as display, search::double as search from panel)
        unpivot include nulls (value for "column" in (sales_dollars, avg_price, competitor_price, acv_distribution, promo_depth, holiday_flag, tv, radio, social, display, search)) u
),
a as (
  select ppg_item, "column", count(*) filter (where value is not null and y is not null)::bigint as n,
    covar_pop(value, y) / sqrt(var_pop(case when y is not null then value end) * var_pop(case when value is not null then y end)) as r
  from l group by grouping sets ((ppg_item, "column"), ("column"))
)
select ppg_item, "column", n, case when isnan(r) or isinf(r) then null else r end as corr from a
