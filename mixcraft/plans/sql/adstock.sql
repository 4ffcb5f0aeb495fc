with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
r as (
  select ppg_item, week_start, row_number() over (partition by ppg_item order by week_start) as rn, coalesce(tv, 0) as tv, coalesce(radio, 0) as radio, coalesce(social, 0) as social, coalesce(display, 0) as display, coalesce(search, 0) as search
  from panel
),
l as (unpivot r on tv, radio, social, display, search into name col value x),
ad as (
  select a.ppg_item, a.week_start, a.col, h.h as half_life,
    sum(b.x * pow(pow(0.5, 1.0 / h.h), a.rn - b.rn)) as value
  from l a join l b on a.ppg_item = b.ppg_item and a.col = b.col and b.rn <= a.rn,
    (values (1), (2), (4)) h(h)
  group by all
)
select ppg_item, week_start, col as "column", half_life::integer as half_life, value from ad
