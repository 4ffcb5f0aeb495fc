with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
)
select ppg_item, week_start, region, category,
  coalesce(first_value(units_sold ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(units_sold ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as units_sold, coalesce(first_value(sales_dollars ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(sales_dollars ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as sales_dollars, coalesce(first_value(avg_price ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(avg_price ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as avg_price, coalesce(first_value(competitor_price ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(competitor_price ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as competitor_price, coalesce(first_value(acv_distribution ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(acv_distribution ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as acv_distribution, coalesce(first_value(promo_depth ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(promo_depth ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as promo_depth, coalesce(first_value(holiday_flag ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(holiday_flag ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as holiday_flag, coalesce(first_value(tv ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(tv ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as tv, coalesce(first_value(radio ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(radio ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as radio, coalesce(first_value(social ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(social ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as social, coalesce(first_value(display ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(display ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as display, coalesce(first_value(search ignore nulls) over (partition by ppg_item order by week_start rows between current row and unbounded following), last_value(search ignore nulls) over (partition by ppg_item order by week_start rows between unbounded preceding and current row)) as search
from panel
