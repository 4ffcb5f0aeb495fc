with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
l as (
  select ppg_item, week_start, "column", value
  from (select ppg_item, week_start, units_sold::double as units_sold, sales_dollars::double as sales_dollars, avg_price::double as avg_price, competitor_price::double as competitor_price, acv_distribution::double as acv_distribution, promo_depth::double as promo_depth, holiday_flag::double as holiday_flag, tv::double as tv, radio::double as radio, social::double as social, display::double as display, search::double as search from panel)
        unpivot include nulls (value for "column" in (units_sold, sales_dollars, avg_price, competitor_price, acv_distribution, promo_depth, holiday_flag, tv, radio, social, display, search)) u
  where value is not null
),
o as (select "column", avg(value) as m, stddev_samp(value) as s from l group by 1),
g as (select ppg_item, "column", avg(value) as m, stddev_samp(value) as s from l group by 1, 2),
z as (
  select 'all' as scope, l.ppg_item, l."column", l.week_start, l.value, (l.value - o.m) / o.s as z, o.s
  from l join o using ("column")
  union all
  select 'group', l.ppg_item, l."column", l.week_start, l.value, (l.value - g.m) / g.s, g.s
  from l join g using (ppg_item, "column")
)
select scope, ppg_item, "column", week_start, value, z from z where s is not null and s != 0 and abs(z) > 3
