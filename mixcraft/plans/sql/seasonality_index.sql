with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
a as (select avg(units_sold) as m from panel),
wk as (select weekofyear(week_start) as k, avg(units_sold) as m from panel group by 1),
mo as (select month(week_start) as k, avg(units_sold) as m from panel group by 1)
select p.ppg_item, p.week_start, wk.m / a.m as s_index_weekly, mo.m / a.m as s_index_monthly
from panel p join wk on weekofyear(p.week_start) = wk.k join mo on month(p.week_start) = mo.k, a
