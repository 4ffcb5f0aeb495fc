select 'units_sold' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(units_sold::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select units_sold, case when coalesce(units_sold::varchar = 'nan', false) or coalesce(units_sold::varchar in ('inf', '-inf'), false) then null else units_sold end as x from media_panel) t,
    (select avg(case when coalesce(units_sold::varchar = 'nan', false) or coalesce(units_sold::varchar in ('inf', '-inf'), false) then null else units_sold end) as m, stddev_samp(case when coalesce(units_sold::varchar = 'nan', false) or coalesce(units_sold::varchar in ('inf', '-inf'), false) then null else units_sold end) as s, quantile_cont(case when coalesce(units_sold::varchar = 'nan', false) or coalesce(units_sold::varchar in ('inf', '-inf'), false) then null else units_sold end, 0.25) as q1, quantile_cont(case when coalesce(units_sold::varchar = 'nan', false) or coalesce(units_sold::varchar in ('inf', '-inf'), false) then null else units_sold end, 0.75) as q3 from media_panel) st
union all
select 'sales_dollars' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(sales_dollars::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select sales_dollars, case when coalesce(sales_dollars::varchar = 'nan', false) or coalesce(sales_dollars::varchar in ('inf', '-inf'), false) then null else sales_dollars end as x from media_panel) t,
    (select avg(case when coalesce(sales_dollars::varchar = 'nan', false) or coalesce(sales_dollars::varchar in ('inf', '-inf'), false) then null else sales_dollars end) as m, stddev_samp(case when coalesce(sales_dollars::varchar = 'nan', false) or coalesce(sales_dollars::varchar in ('inf', '-inf'), false) then null else sales_dollars end) as s, quantile_cont(case when coalesce(sales_dollars::varchar = 'nan', false) or coalesce(sales_dollars::varchar in ('inf', '-inf'), false) then null else sales_dollars end, 0.25) as q1, quantile_cont(case when coalesce(sales_dollars::varchar = 'nan', false) or coalesce(sales_dollars::varchar in ('inf', '-inf'), false) then null else sales_dollars end, 0.75) as q3 from media_panel) st
union all
select 'avg_price' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(avg_price::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select avg_price, case when coalesce(avg_price::varchar = 'nan', false) or coalesce(avg_price::varchar in ('inf', '-inf'), false) then null else avg_price end as x from media_panel) t,
    (select avg(case when coalesce(avg_price::varchar = 'nan', false) or coalesce(avg_price::varchar in ('inf', '-inf'), false) then null else avg_price end) as m, stddev_samp(case when coalesce(avg_price::varchar = 'nan', false) or coalesce(avg_price::varchar in ('inf', '-inf'), false) then null else avg_price end) as s, quantile_cont(case when coalesce(avg_price::varchar = 'nan', false) or coalesce(avg_price::varchar in ('inf', '-inf'), false) then null else avg_price end, 0.25) as q1, quantile_cont(case when coalesce(avg_price::varchar = 'nan', false) or coalesce(avg_price::varchar in ('inf', '-inf'), false) then null else avg_price end, 0.75) as q3 from media_panel) st
union all
select 'competitor_price' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(competitor_price::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select competitor_price, case when coalesce(competitor_price::varchar = 'nan', false) or coalesce(competitor_price::varchar in ('inf', '-inf'), false) then null else competitor_price end as x from media_panel) t,
    (select avg(case when coalesce(competitor_price::varchar = 'nan', false) or coalesce(competitor_price::varchar in ('inf', '-inf'), false) then null else competitor_price end) as m, stddev_samp(case when coalesce(competitor_price::varchar = 'nan', false) or coalesce(competitor_price::varchar in ('inf', '-inf'), false) then null else competitor_price end) as s, quantile_cont(case when coalesce(competitor_price::varchar = 'nan', false) or coalesce(competitor_price::varchar in ('inf', '-inf'), false) then null else competitor_price end, 0.25) as q1, quantile_cont(case when coalesce(competitor_price::varchar = 'nan', false) or coalesce(competitor_price::varchar in ('inf', '-inf'), false) then null else competitor_price end, 0.75) as q3 from media_panel) st
union all
select 'acv_distribution' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(acv_distribution::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select acv_distribution, case when coalesce(acv_distribution::varchar = 'nan', false) or coalesce(acv_distribution::varchar in ('inf', '-inf'), false) then null else acv_distribution end as x from media_panel) t,
    (select avg(case when coalesce(acv_distribution::varchar = 'nan', false) or coalesce(acv_distribution::varchar in ('inf', '-inf'), false) then null else acv_distribution end) as m, stddev_samp(case when coalesce(acv_distribution::varchar = 'nan', false) or coalesce(acv_distribution::varchar in ('inf', '-inf'), false) then null else acv_distribution end) as s, quantile_cont(case when coalesce(acv_distribution::varchar = 'nan', false) or coalesce(acv_distribution::varchar in ('inf', '-inf'), false) then null else acv_distribution end, 0.25) as q1, quantile_cont(case when coalesce(acv_distribution::varchar = 'nan', false) or coalesce(acv_distribution::varchar in ('inf', '-inf'), false) then null else acv_distribution end, 0.75) as q3 from media_panel) st
union all
select 'promo_depth' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(promo_depth::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select promo_depth, case when coalesce(promo_depth::varchar = 'nan', false) or coalesce(promo_depth::varchar in ('inf', '-inf'), false) then null else promo_depth end as x from media_panel) t,
    (select avg(case when coalesce(promo_depth::varchar = 'nan', false) or coalesce(promo_depth::varchar in ('inf', '-inf'), false) then null else promo_depth end) as m, stddev_samp(case when coalesce(promo_depth::varchar = 'nan', false) or coalesce(promo_depth::varchar in ('inf', '-inf'), false) then null else promo_depth end) as s, quantile_cont(case when coalesce(promo_depth::varchar = 'nan', false) or coalesce(promo_depth::varchar in ('inf', '-inf'), false) then null else promo_depth end, 0.25) as q1, quantile_cont(case when coalesce(promo_depth::varchar = 'nan', false) or coalesce(promo_depth::varchar in ('inf', '-inf'), false) then null else promo_depth end, 0.75) as q3 from media_panel) st
union all
select 'holiday_flag' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(holiday_flag::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select holiday_flag, case when coalesce(holiday_flag::varchar = 'nan', false) or coalesce(holiday_flag::varchar in ('inf', '-inf'), false) then null else holiday_flag end as x from media_panel) t,
    (select avg(case when coalesce(holiday_flag::varchar = 'nan', false) or coalesce(holiday_flag::varchar in ('inf', '-inf'), false) then null else holiday_flag end) as m, stddev_samp(case when coalesce(holiday_flag::varchar = 'nan', false) or coalesce(holiday_flag::varchar in ('inf', '-inf'), false) then null else holiday_flag end) as s, quantile_cont(case when coalesce(holiday_flag::varchar = 'nan', false) or coalesce(holiday_flag::varchar in ('inf', '-inf'), false) then null else holiday_flag end, 0.25) as q1, quantile_cont(case when coalesce(holiday_flag::varchar = 'nan', false) or coalesce(holiday_flag::varchar in ('inf', '-inf'), false) then null else holiday_flag end, 0.75) as q3 from media_panel) st
union all
select 'tv' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(tv::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select tv, case when coalesce(tv::varchar = 'nan', false) or coalesce(tv::varchar in ('inf', '-inf'), false) then null else tv end as x from media_panel) t,
    (select avg(case when coalesce(tv::varchar = 'nan', false) or coalesce(tv::varchar in ('inf', '-inf'), false) then null else tv end) as m, stddev_samp(case when coalesce(tv::varchar = 'nan', false) or coalesce(tv::varchar in ('inf', '-inf'), false) then null else tv end) as s, quantile_cont(case when coalesce(tv::varchar = 'nan', false) or coalesce(tv::varchar in ('inf', '-inf'), false) then null else tv end, 0.25) as q1, quantile_cont(case when coalesce(tv::varchar = 'nan', false) or coalesce(tv::varchar in ('inf', '-inf'), false) then null else tv end, 0.75) as q3 from media_panel) st
union all
select 'radio' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(radio::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select radio, case when coalesce(radio::varchar = 'nan', false) or coalesce(radio::varchar in ('inf', '-inf'), false) then null else radio end as x from media_panel) t,
    (select avg(case when coalesce(radio::varchar = 'nan', false) or coalesce(radio::varchar in ('inf', '-inf'), false) then null else radio end) as m, stddev_samp(case when coalesce(radio::varchar = 'nan', false) or coalesce(radio::varchar in ('inf', '-inf'), false) then null else radio end) as s, quantile_cont(case when coalesce(radio::varchar = 'nan', false) or coalesce(radio::varchar in ('inf', '-inf'), false) then null else radio end, 0.25) as q1, quantile_cont(case when coalesce(radio::varchar = 'nan', false) or coalesce(radio::varchar in ('inf', '-inf'), false) then null else radio end, 0.75) as q3 from media_panel) st
union all
select 'social' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(social::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select social, case when coalesce(social::varchar = 'nan', false) or coalesce(social::varchar in ('inf', '-inf'), false) then null else social end as x from media_panel) t,
    (select avg(case when coalesce(social::varchar = 'nan', false) or coalesce(social::varchar in ('inf', '-inf'), false) then null else social end) as m, stddev_samp(case when coalesce(social::varchar = 'nan', false) or coalesce(social::varchar in ('inf', '-inf'), false) then null else social end) as s, quantile_cont(case when coalesce(social::varchar = 'nan', false) or coalesce(social::varchar in ('inf', '-inf'), false) then null else social end, 0.25) as q1, quantile_cont(case when coalesce(social::varchar = 'nan', false) or coalesce(social::varchar in ('inf', '-inf'), false) then null else social end, 0.75) as q3 from media_panel) st
union all
select 'display' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(display::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select display, case when coalesce(display::varchar = 'nan', false) or coalesce(display::varchar in ('inf', '-inf'), false) then null else display end as x from media_panel) t,
    (select avg(case when coalesce(display::varchar = 'nan', false) or coalesce(display::varchar in ('inf', '-inf'), false) then null else display end) as m, stddev_samp(case when coalesce(display::varchar = 'nan', false) or coalesce(display::varchar in ('inf', '-inf'), false) then null else display end) as s, quantile_cont(case when coalesce(display::varchar = 'nan', false) or coalesce(display::varchar in ('inf', '-inf'), false) then null else display end, 0.25) as q1, quantile_cont(case when coalesce(display::varchar = 'nan', false) or coalesce(display::varchar in ('inf', '-inf'), false) then null else display end, 0.75) as q3 from media_panel) st
union all
select 'search' as "column",
    count(*) filter (where abs(x - m) > 3 * s)::bigint as n_sigma,
    count(*) filter (where x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))::bigint as n_iqr,
    count(*) filter (where coalesce(search::varchar in ('inf', '-inf'), false))::bigint as n_infinite
  from (select search, case when coalesce(search::varchar = 'nan', false) or coalesce(search::varchar in ('inf', '-inf'), false) then null else search end as x from media_panel) t,
    (select avg(case when coalesce(search::varchar = 'nan', false) or coalesce(search::varchar in ('inf', '-inf'), false) then null else search end) as m, stddev_samp(case when coalesce(search::varchar = 'nan', false) or coalesce(search::varchar in ('inf', '-inf'), false) then null else search end) as s, quantile_cont(case when coalesce(search::varchar = 'nan', false) or coalesce(search::varchar in ('inf', '-inf'), false) then null else search end, 0.25) as q1, quantile_cont(case when coalesce(search::varchar = 'nan', false) or coalesce(search::varchar in ('inf', '-inf'), false) then null else search end, 0.75) as q3 from media_panel) st
