with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
l as (
  select ppg_item, week_start, "column", case when coalesce(value::varchar = 'nan', false) then null else value end as value
  from (select ppg_item, week_start, units_sold::double as units_sold, sales_dollars::double as sales_dollars, avg_price::double as avg_price, competitor_price::double as competitor_price, acv_distribution::double as acv_distribution, promo_depth::double as promo_depth, holiday_flag::double as holiday_flag, tv::double as tv, radio::double as radio, social::double as social, display::double as display, search::double as search from panel)
        unpivot include nulls (value for "column" in (units_sold, sales_dollars, avg_price, competitor_price, acv_distribution, promo_depth, holiday_flag, tv, radio, social, display, search)) u
),
l2 as (select * from l),
a as (
  select ppg_item, "column", count(value)::bigint as n, avg(value) as mean, stddev_samp(value) as std, min(value) as min,
    quantile_cont(value, [0.1, 0.25, 0.5, 0.75, 0.9]) as q, max(value) as max, count(*) filter (where value is null)::bigint as n_missing,
    count(*) as rows, count(*) filter (where value = 0)::bigint as n_zero,
    min(week_start) filter (where value is not null) as first_week, max(week_start) filter (where value is not null) as last_week
  from l group by grouping sets ((ppg_item, "column"), ("column"))
)
select ppg_item, "column", n, mean, std, min, q[1] as p10, q[2] as p25, q[3] as p50, q[4] as p75, q[5] as p90, max,
  n_missing, n_missing / rows as missing_frac, n_zero, first_week, last_week
from a
