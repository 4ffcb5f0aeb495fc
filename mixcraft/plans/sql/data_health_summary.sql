with a as (
  select count(*) as n_rows,
    count(*) filter (where ppg_item is null) + count(*) filter (where week_start is null) + count(*) filter (where region is null) + count(*) filter (where category is null) + count(*) filter (where units_sold is null or coalesce(units_sold::varchar = 'nan', false)) + count(*) filter (where sales_dollars is null or coalesce(sales_dollars::varchar = 'nan', false)) + count(*) filter (where avg_price is null or coalesce(avg_price::varchar = 'nan', false)) + count(*) filter (where competitor_price is null or coalesce(competitor_price::varchar = 'nan', false)) + count(*) filter (where acv_distribution is null or coalesce(acv_distribution::varchar = 'nan', false)) + count(*) filter (where promo_depth is null or coalesce(promo_depth::varchar = 'nan', false)) + count(*) filter (where holiday_flag is null or coalesce(holiday_flag::varchar = 'nan', false)) + count(*) filter (where tv is null or coalesce(tv::varchar = 'nan', false)) + count(*) filter (where radio is null or coalesce(radio::varchar = 'nan', false)) + count(*) filter (where social is null or coalesce(social::varchar = 'nan', false)) + count(*) filter (where display is null or coalesce(display::varchar = 'nan', false)) + count(*) filter (where search is null or coalesce(search::varchar = 'nan', false)) as miss,
    (coalesce(bool_and(ppg_item is not distinct from region), true))::int + (coalesce(bool_and(ppg_item is not distinct from category), true) or coalesce(bool_and(region is not distinct from category), true))::int + (coalesce(bool_and(units_sold is not distinct from sales_dollars), true))::int + (coalesce(bool_and(units_sold is not distinct from avg_price), true) or coalesce(bool_and(sales_dollars is not distinct from avg_price), true))::int + (coalesce(bool_and(units_sold is not distinct from competitor_price), true) or coalesce(bool_and(sales_dollars is not distinct from competitor_price), true) or coalesce(bool_and(avg_price is not distinct from competitor_price), true))::int + (coalesce(bool_and(units_sold is not distinct from acv_distribution), true) or coalesce(bool_and(sales_dollars is not distinct from acv_distribution), true) or coalesce(bool_and(avg_price is not distinct from acv_distribution), true) or coalesce(bool_and(competitor_price is not distinct from acv_distribution), true))::int + (coalesce(bool_and(units_sold is not distinct from promo_depth), true) or coalesce(bool_and(sales_dollars is not distinct from promo_depth), true) or coalesce(bool_and(avg_price is not distinct from promo_depth), true) or coalesce(bool_and(competitor_price is not distinct from promo_depth), true) or coalesce(bool_and(acv_distribution is not distinct from promo_depth), true))::int + (coalesce(bool_and(units_sold is not distinct from holiday_flag), true) or coalesce(bool_and(sales_dollars is not distinct from holiday_flag), true) or coalesce(bool_and(avg_price is not distinct from holiday_flag), true) or coalesce(bool_and(competitor_price is not distinct from holiday_flag), true) or coalesce(bool_and(acv_distribution is not distinct from holiday_flag), true) or coalesce(bool_and(promo_depth is not distinct from holiday_flag), true))::int + (coalesce(bool_and(units_sold is not distinct from tv), true) or coalesce(bool_and(sales_dollars is not distinct from tv), true) or coalesce(bool_and(avg_price is not distinct from tv), true) or coalesce(bool_and(competitor_price is not distinct from tv), true) or coalesce(bool_and(acv_distribution is not distinct from tv), true) or coalesce(bool_and(promo_depth is not distinct from tv), true) or coalesce(bool_and(holiday_flag is not distinct from tv), true))::int + (coalesce(bool_and(units_sold is not distinct from radio), true) or coalesce(bool_and(sales_dollars is not distinct from radio), true) or coalesce(bool_and(avg_price is not distinct from radio), true) or coalesce(bool_and(competitor_price is not distinct from radio), true) or coalesce(bool_and(acv_distribution is not distinct from radio), true) or coalesce(bool_and(promo_depth is not distinct from radio), true) or coalesce(bool_and(holiday_flag is not distinct from radio), true) or coalesce(bool_and(tv is not distinct from radio), true))::int + (coalesce(bool_and(units_sold is not distinct from social), true) or coalesce(bool_and(sales_dollars is not distinct from social), true) or coalesce(bool_and(avg_price is not distinct from social), true) or coalesce(bool_and(competitor_price is not distinct from social), true) or coalesce(bool_and(acv_distribution is not distinct from social), true) or coalesce(bool_and(promo_depth is not distinct from social), true) or coalesce(bool_and(holiday_flag is not distinct from social), true) or coalesce(bool_and(tv is not distinct from social), true) or coalesce(bool_and(radio is not distinct from social), true))::int + (coalesce(bool_and(units_sold is not distinct from display), true) or coalesce(bool_and(sales_dollars is not distinct from display), true) or coalesce(bool_and(avg_price is not distinct from display), true) or coalesce(bool_and(competitor_price is not distinct from display), true) or coalesce(bool_and(acv_distribution is not distinct from display), true) or coalesce(bool_and(promo_depth is not distinct from display), true) or coalesce(bool_and(holiday_flag is not distinct from display), true) or coalesce(bool_and(tv is not distinct from display), true) or coalesce(bool_and(radio is not distinct from display), true) or coalesce(bool_and(social is not distinct from display), true))::int + (coalesce(bool_and(units_sold is not distinct from search), true) or coalesce(bool_and(sales_dollars is not distinct from search), true) or coalesce(bool_and(avg_price is not distinct from search), true) or coalesce(bool_and(competitor_price is not distinct from search), true) or coalesce(bool_and(acv_distribution is not distinct from search), true) or coalesce(bool_and(promo_depth is not distinct from search), true) or coalesce(bool_and(holiday_flag is not distinct from search), true) or coalesce(bool_and(tv is not distinct from search), true) or coalesce(bool_and(radio is not distinct from search), true) or coalesce(bool_and(social is not distinct from search), true) or coalesce(bool_and(display is not distinct from search), true))::int as dup_cols
  from media_panel
),
d as (select count(*) as n_distinct from (select distinct * from media_panel))
select n_rows::bigint as n_rows, 16 as n_cols, 75.0::double as numeric_col_pct, 25.0::double as other_col_pct,
  100.0 * miss / (n_rows * 16) as missing_cell_pct, 100.0 * (n_rows - n_distinct) / n_rows as duplicate_row_pct,
  100.0 * dup_cols / 16 as duplicate_col_pct
from a, d
