with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
)
select ppg_item, week_start, case when units_sold > -1 then ln(1 + units_sold) end as units_sold, case when tv > -1 then ln(1 + tv) end as tv, case when radio > -1 then ln(1 + radio) end as radio, case when social > -1 then ln(1 + social) end as social, case when display > -1 then ln(1 + display) end as display, case when search > -1 then ln(1 + search) end as search, case when acv_distribution > -1 then ln(1 + acv_distribution) end as acv_distribution, case when avg_price > -1 then ln(1 + avg_price) end as avg_price, case when promo_depth > -1 then ln(1 + promo_depth) end as promo_depth from panel
