with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
)
select ppg_item, week_start, 'tv' as column, 1 as "window", tv::double as value from panel union all select ppg_item, week_start, 'tv' as column, 2 as "window", case when tv is null then null else tv + coalesce(sum(tv) over (partition by ppg_item order by week_start rows between 1 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'tv' as column, 3 as "window", case when tv is null then null else tv + coalesce(sum(tv) over (partition by ppg_item order by week_start rows between 2 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'radio' as column, 1 as "window", radio::double as value from panel union all select ppg_item, week_start, 'radio' as column, 2 as "window", case when radio is null then null else radio + coalesce(sum(radio) over (partition by ppg_item order by week_start rows between 1 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'radio' as column, 3 as "window", case when radio is null then null else radio + coalesce(sum(radio) over (partition by ppg_item order by week_start rows between 2 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'social' as column, 1 as "window", social::double as value from panel union all select ppg_item, week_start, 'social' as column, 2 as "window", case when social is null then null else social + coalesce(sum(social) over (partition by ppg_item order by week_start rows between 1 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'social' as column, 3 as "window", case when social is null then null else social + coalesce(sum(social) over (partition by ppg_item order by week_start rows between 2 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'display' as column, 1 as "window", display::double as value from panel union all select ppg_item, week_start, 'display' as column, 2 as "window", case when display is null then null else display + coalesce(sum(display) over (partition by ppg_item order by week_start rows between 1 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'display' as column, 3 as "window", case when display is null then null else display + coalesce(sum(display) over (partition by ppg_item order by week_start rows between 2 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'search' as column, 1 as "window", search::double as value from panel union all select ppg_item, week_start, 'search' as column, 2 as "window", case when search is null then null else search + coalesce(sum(search) over (partition by ppg_item order by week_start rows between 1 preceding and 1 preceding), 0) end as value from panel union all select ppg_item, week_start, 'search' as column, 3 as "window", case when search is null then null else search + coalesce(sum(search) over (partition by ppg_item order by week_start rows between 2 preceding and 1 preceding), 0) end as value from panel
