with c as (
  select 0 as i, 1 as j, 'units_sold' as column_a, 'sales_dollars' as column_b, covar_samp(case when units_sold is not null and sales_dollars is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(sales_dollars::varchar = 'nan', false) then units_sold end, case when units_sold is not null and sales_dollars is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(sales_dollars::varchar = 'nan', false) then sales_dollars end) as covariance, covar_pop(case when units_sold is not null and sales_dollars is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(sales_dollars::varchar = 'nan', false) then units_sold end, case when units_sold is not null and sales_dollars is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(sales_dollars::varchar = 'nan', false) then sales_dollars end) / sqrt(var_pop(case when units_sold is not null and sales_dollars is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(sales_dollars::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and sales_dollars is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(sales_dollars::varchar = 'nan', false) then sales_dollars end)) as r from media_panel
  union all select 0 as i, 2 as j, 'units_sold' as column_a, 'avg_price' as column_b, covar_samp(case when units_sold is not null and avg_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then units_sold end, case when units_sold is not null and avg_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then avg_price end) as covariance, covar_pop(case when units_sold is not null and avg_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then units_sold end, case when units_sold is not null and avg_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then avg_price end) / sqrt(var_pop(case when units_sold is not null and avg_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and avg_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then avg_price end)) as r from media_panel
  union all select 0 as i, 3 as j, 'units_sold' as column_a, 'competitor_price' as column_b, covar_samp(case when units_sold is not null and competitor_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then units_sold end, case when units_sold is not null and competitor_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end) as covariance, covar_pop(case when units_sold is not null and competitor_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then units_sold end, case when units_sold is not null and competitor_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end) / sqrt(var_pop(case when units_sold is not null and competitor_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and competitor_price is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end)) as r from media_panel
  union all select 0 as i, 4 as j, 'units_sold' as column_a, 'acv_distribution' as column_b, covar_samp(case when units_sold is not null and acv_distribution is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then units_sold end, case when units_sold is not null and acv_distribution is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end) as covariance, covar_pop(case when units_sold is not null and acv_distribution is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then units_sold end, case when units_sold is not null and acv_distribution is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end) / sqrt(var_pop(case when units_sold is not null and acv_distribution is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and acv_distribution is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end)) as r from media_panel
  union all select 0 as i, 5 as j, 'units_sold' as column_a, 'promo_depth' as column_b, covar_samp(case when units_sold is not null and promo_depth is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then units_sold end, case when units_sold is not null and promo_depth is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) as covariance, covar_pop(case when units_sold is not null and promo_depth is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then units_sold end, case when units_sold is not null and promo_depth is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) / sqrt(var_pop(case when units_sold is not null and promo_depth is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and promo_depth is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end)) as r from media_panel
  union all select 0 as i, 6 as j, 'units_sold' as column_a, 'holiday_flag' as column_b, covar_samp(case when units_sold is not null and holiday_flag is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then units_sold end, case when units_sold is not null and holiday_flag is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) as covariance, covar_pop(case when units_sold is not null and holiday_flag is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then units_sold end, case when units_sold is not null and holiday_flag is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) / sqrt(var_pop(case when units_sold is not null and holiday_flag is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and holiday_flag is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end)) as r from media_panel
  union all select 0 as i, 7 as j, 'units_sold' as column_a, 'tv' as column_b, covar_samp(case when units_sold is not null and tv is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then units_sold end, case when units_sold is not null and tv is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) as covariance, covar_pop(case when units_sold is not null and tv is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then units_sold end, case when units_sold is not null and tv is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) / sqrt(var_pop(case when units_sold is not null and tv is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and tv is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end)) as r from media_panel
  union all select 0 as i, 8 as j, 'units_sold' as column_a, 'radio' as column_b, covar_samp(case when units_sold is not null and radio is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then units_sold end, case when units_sold is not null and radio is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) as covariance, covar_pop(case when units_sold is not null and radio is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then units_sold end, case when units_sold is not null and radio is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) / sqrt(var_pop(case when units_sold is not null and radio is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and radio is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end)) as r from media_panel
  union all select 0 as i, 9 as j, 'units_sold' as column_a, 'social' as column_b, covar_samp(case when units_sold is not null and social is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then units_sold end, case when units_sold is not null and social is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when units_sold is not null and social is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then units_sold end, case when units_sold is not null and social is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when units_sold is not null and social is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and social is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 0 as i, 10 as j, 'units_sold' as column_a, 'display' as column_b, covar_samp(case when units_sold is not null and display is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then units_sold end, case when units_sold is not null and display is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when units_sold is not null and display is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then units_sold end, case when units_sold is not null and display is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when units_sold is not null and display is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and display is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 0 as i, 11 as j, 'units_sold' as column_a, 'search' as column_b, covar_samp(case when units_sold is not null and search is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then units_sold end, case when units_sold is not null and search is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when units_sold is not null and search is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then units_sold end, case when units_sold is not null and search is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when units_sold is not null and search is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then units_sold end) * var_pop(case when units_sold is not null and search is not null and not coalesce(units_sold::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 1 as i, 2 as j, 'sales_dollars' as column_a, 'avg_price' as column_b, covar_samp(case when sales_dollars is not null and avg_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and avg_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then avg_price end) as covariance, covar_pop(case when sales_dollars is not null and avg_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and avg_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then avg_price end) / sqrt(var_pop(case when sales_dollars is not null and avg_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and avg_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(avg_price::varchar = 'nan', false) then avg_price end)) as r from media_panel
  union all select 1 as i, 3 as j, 'sales_dollars' as column_a, 'competitor_price' as column_b, covar_samp(case when sales_dollars is not null and competitor_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and competitor_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end) as covariance, covar_pop(case when sales_dollars is not null and competitor_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and competitor_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end) / sqrt(var_pop(case when sales_dollars is not null and competitor_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and competitor_price is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end)) as r from media_panel
  union all select 1 as i, 4 as j, 'sales_dollars' as column_a, 'acv_distribution' as column_b, covar_samp(case when sales_dollars is not null and acv_distribution is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and acv_distribution is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end) as covariance, covar_pop(case when sales_dollars is not null and acv_distribution is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and acv_distribution is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end) / sqrt(var_pop(case when sales_dollars is not null and acv_distribution is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and acv_distribution is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end)) as r from media_panel
  union all select 1 as i, 5 as j, 'sales_dollars' as column_a, 'promo_depth' as column_b, covar_samp(case when sales_dollars is not null and promo_depth is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and promo_depth is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) as covariance, covar_pop(case when sales_dollars is not null and promo_depth is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and promo_depth is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) / sqrt(var_pop(case when sales_dollars is not null and promo_depth is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and promo_depth is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end)) as r from media_panel
  union all select 1 as i, 6 as j, 'sales_dollars' as column_a, 'holiday_flag' as column_b, covar_samp(case when sales_dollars is not null and holiday_flag is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and holiday_flag is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) as covariance, covar_pop(case when sales_dollars is not null and holiday_flag is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and holiday_flag is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) / sqrt(var_pop(case when sales_dollars is not null and holiday_flag is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and holiday_flag is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end)) as r from media_panel
  union all select 1 as i, 7 as j, 'sales_dollars' as column_a, 'tv' as column_b, covar_samp(case when sales_dollars is not null and tv is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and tv is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) as covariance, covar_pop(case when sales_dollars is not null and tv is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and tv is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) / sqrt(var_pop(case when sales_dollars is not null and tv is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and tv is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end)) as r from media_panel
  union all select 1 as i, 8 as j, 'sales_dollars' as column_a, 'radio' as column_b, covar_samp(case when sales_dollars is not null and radio is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and radio is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) as covariance, covar_pop(case when sales_dollars is not null and radio is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and radio is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) / sqrt(var_pop(case when sales_dollars is not null and radio is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and radio is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end)) as r from media_panel
  union all select 1 as i, 9 as j, 'sales_dollars' as column_a, 'social' as column_b, covar_samp(case when sales_dollars is not null and social is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and social is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when sales_dollars is not null and social is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and social is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when sales_dollars is not null and social is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and social is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 1 as i, 10 as j, 'sales_dollars' as column_a, 'display' as column_b, covar_samp(case when sales_dollars is not null and display is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and display is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when sales_dollars is not null and display is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and display is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when sales_dollars is not null and display is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and display is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 1 as i, 11 as j, 'sales_dollars' as column_a, 'search' as column_b, covar_samp(case when sales_dollars is not null and search is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and search is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when sales_dollars is not null and search is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then sales_dollars end, case when sales_dollars is not null and search is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when sales_dollars is not null and search is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then sales_dollars end) * var_pop(case when sales_dollars is not null and search is not null and not coalesce(sales_dollars::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 2 as i, 3 as j, 'avg_price' as column_a, 'competitor_price' as column_b, covar_samp(case when avg_price is not null and competitor_price is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then avg_price end, case when avg_price is not null and competitor_price is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end) as covariance, covar_pop(case when avg_price is not null and competitor_price is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then avg_price end, case when avg_price is not null and competitor_price is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end) / sqrt(var_pop(case when avg_price is not null and competitor_price is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and competitor_price is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(competitor_price::varchar = 'nan', false) then competitor_price end)) as r from media_panel
  union all select 2 as i, 4 as j, 'avg_price' as column_a, 'acv_distribution' as column_b, covar_samp(case when avg_price is not null and acv_distribution is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then avg_price end, case when avg_price is not null and acv_distribution is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end) as covariance, covar_pop(case when avg_price is not null and acv_distribution is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then avg_price end, case when avg_price is not null and acv_distribution is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end) / sqrt(var_pop(case when avg_price is not null and acv_distribution is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and acv_distribution is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end)) as r from media_panel
  union all select 2 as i, 5 as j, 'avg_price' as column_a, 'promo_depth' as column_b, covar_samp(case when avg_price is not null and promo_depth is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then avg_price end, case when avg_price is not null and promo_depth is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) as covariance, covar_pop(case when avg_price is not null and promo_depth is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then avg_price end, case when avg_price is not null and promo_depth is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) / sqrt(var_pop(case when avg_price is not null and promo_depth is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and promo_depth is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end)) as r from media_panel
  union all select 2 as i, 6 as j, 'avg_price' as column_a, 'holiday_flag' as column_b, covar_samp(case when avg_price is not null and holiday_flag is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then avg_price end, case when avg_price is not null and holiday_flag is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) as covariance, covar_pop(case when avg_price is not null and holiday_flag is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then avg_price end, case when avg_price is not null and holiday_flag is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) / sqrt(var_pop(case when avg_price is not null and holiday_flag is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and holiday_flag is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end)) as r from media_panel
  union all select 2 as i, 7 as j, 'avg_price' as column_a, 'tv' as column_b, covar_samp(case when avg_price is not null and tv is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then avg_price end, case when avg_price is not null and tv is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) as covariance, covar_pop(case when avg_price is not null and tv is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then avg_price end, case when avg_price is not null and tv is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) / sqrt(var_pop(case when avg_price is not null and tv is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and tv is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end)) as r from media_panel
  union all select 2 as i, 8 as j, 'avg_price' as column_a, 'radio' as column_b, covar_samp(case when avg_price is not null and radio is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then avg_price end, case when avg_price is not null and radio is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) as covariance, covar_pop(case when avg_price is not null and radio is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then avg_price end, case when avg_price is not null and radio is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) / sqrt(var_pop(case when avg_price is not null and radio is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and radio is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end)) as r from media_panel
  union all select 2 as i, 9 as j, 'avg_price' as column_a, 'social' as column_b, covar_samp(case when avg_price is not null and social is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then avg_price end, case when avg_price is not null and social is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when avg_price is not null and social is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then avg_price end, case when avg_price is not null and social is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when avg_price is not null and social is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and social is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 2 as i, 10 as j, 'avg_price' as column_a, 'display' as column_b, covar_samp(case when avg_price is not null and display is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then avg_price end, case when avg_price is not null and display is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when avg_price is not null and display is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then avg_price end, case when avg_price is not null and display is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when avg_price is not null and display is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and display is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 2 as i, 11 as j, 'avg_price' as column_a, 'search' as column_b, covar_samp(case when avg_price is not null and search is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then avg_price end, case when avg_price is not null and search is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when avg_price is not null and search is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then avg_price end, case when avg_price is not null and search is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when avg_price is not null and search is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then avg_price end) * var_pop(case when avg_price is not null and search is not null and not coalesce(avg_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 3 as i, 4 as j, 'competitor_price' as column_a, 'acv_distribution' as column_b, covar_samp(case when competitor_price is not null and acv_distribution is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and acv_distribution is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end) as covariance, covar_pop(case when competitor_price is not null and acv_distribution is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and acv_distribution is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end) / sqrt(var_pop(case when competitor_price is not null and acv_distribution is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then competitor_price end) * var_pop(case when competitor_price is not null and acv_distribution is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(acv_distribution::varchar = 'nan', false) then acv_distribution end)) as r from media_panel
  union all select 3 as i, 5 as j, 'competitor_price' as column_a, 'promo_depth' as column_b, covar_samp(case when competitor_price is not null and promo_depth is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and promo_depth is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) as covariance, covar_pop(case when competitor_price is not null and promo_depth is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and promo_depth is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) / sqrt(var_pop(case when competitor_price is not null and promo_depth is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then competitor_price end) * var_pop(case when competitor_price is not null and promo_depth is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end)) as r from media_panel
  union all select 3 as i, 6 as j, 'competitor_price' as column_a, 'holiday_flag' as column_b, covar_samp(case when competitor_price is not null and holiday_flag is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and holiday_flag is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) as covariance, covar_pop(case when competitor_price is not null and holiday_flag is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and holiday_flag is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) / sqrt(var_pop(case when competitor_price is not null and holiday_flag is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then competitor_price end) * var_pop(case when competitor_price is not null and holiday_flag is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end)) as r from media_panel
  union all select 3 as i, 7 as j, 'competitor_price' as column_a, 'tv' as column_b, covar_samp(case when competitor_price is not null and tv is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and tv is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) as covariance, covar_pop(case when competitor_price is not null and tv is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and tv is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) / sqrt(var_pop(case when competitor_price is not null and tv is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then competitor_price end) * var_pop(case when competitor_price is not null and tv is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end)) as r from media_panel
  union all select 3 as i, 8 as j, 'competitor_price' as column_a, 'radio' as column_b, covar_samp(case when competitor_price is not null and radio is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and radio is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) as covariance, covar_pop(case when competitor_price is not null and radio is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and radio is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) / sqrt(var_pop(case when competitor_price is not null and radio is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then competitor_price end) * var_pop(case when competitor_price is not null and radio is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end)) as r from media_panel
  union all select 3 as i, 9 as j, 'competitor_price' as column_a, 'social' as column_b, covar_samp(case when competitor_price is not null and social is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and social is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when competitor_price is not null and social is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and social is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when competitor_price is not null and social is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then competitor_price end) * var_pop(case when competitor_price is not null and social is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 3 as i, 10 as j, 'competitor_price' as column_a, 'display' as column_b, covar_samp(case when competitor_price is not null and display is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and display is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when competitor_price is not null and display is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and display is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when competitor_price is not null and display is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then competitor_price end) * var_pop(case when competitor_price is not null and display is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 3 as i, 11 as j, 'competitor_price' as column_a, 'search' as column_b, covar_samp(case when competitor_price is not null and search is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and search is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when competitor_price is not null and search is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then competitor_price end, case when competitor_price is not null and search is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when competitor_price is not null and search is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then competitor_price end) * var_pop(case when competitor_price is not null and search is not null and not coalesce(competitor_price::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 4 as i, 5 as j, 'acv_distribution' as column_a, 'promo_depth' as column_b, covar_samp(case when acv_distribution is not null and promo_depth is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and promo_depth is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) as covariance, covar_pop(case when acv_distribution is not null and promo_depth is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and promo_depth is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end) / sqrt(var_pop(case when acv_distribution is not null and promo_depth is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then acv_distribution end) * var_pop(case when acv_distribution is not null and promo_depth is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(promo_depth::varchar = 'nan', false) then promo_depth end)) as r from media_panel
  union all select 4 as i, 6 as j, 'acv_distribution' as column_a, 'holiday_flag' as column_b, covar_samp(case when acv_distribution is not null and holiday_flag is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and holiday_flag is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) as covariance, covar_pop(case when acv_distribution is not null and holiday_flag is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and holiday_flag is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) / sqrt(var_pop(case when acv_distribution is not null and holiday_flag is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then acv_distribution end) * var_pop(case when acv_distribution is not null and holiday_flag is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end)) as r from media_panel
  union all select 4 as i, 7 as j, 'acv_distribution' as column_a, 'tv' as column_b, covar_samp(case when acv_distribution is not null and tv is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and tv is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) as covariance, covar_pop(case when acv_distribution is not null and tv is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and tv is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) / sqrt(var_pop(case when acv_distribution is not null and tv is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then acv_distribution end) * var_pop(case when acv_distribution is not null and tv is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end)) as r from media_panel
  union all select 4 as i, 8 as j, 'acv_distribution' as column_a, 'radio' as column_b, covar_samp(case when acv_distribution is not null and radio is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and radio is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) as covariance, covar_pop(case when acv_distribution is not null and radio is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and radio is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) / sqrt(var_pop(case when acv_distribution is not null and radio is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then acv_distribution end) * var_pop(case when acv_distribution is not null and radio is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end)) as r from media_panel
  union all select 4 as i, 9 as j, 'acv_distribution' as column_a, 'social' as column_b, covar_samp(case when acv_distribution is not null and social is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and social is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when acv_distribution is not null and social is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and social is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when acv_distribution is not null and social is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then acv_distribution end) * var_pop(case when acv_distribution is not null and social is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 4 as i, 10 as j, 'acv_distribution' as column_a, 'display' as column_b, covar_samp(case when acv_distribution is not null and display is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and display is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when acv_distribution is not null and display is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and display is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when acv_distribution is not null and display is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then acv_distribution end) * var_pop(case when acv_distribution is not null and display is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 4 as i, 11 as j, 'acv_distribution' as column_a, 'search' as column_b, covar_samp(case when acv_distribution is not null and search is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and search is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when acv_distribution is not null and search is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then acv_distribution end, case when acv_distribution is not null and search is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when acv_distribution is not null and search is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then acv_distribution end) * var_pop(case when acv_distribution is not null and search is not null and not coalesce(acv_distribution::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 5 as i, 6 as j, 'promo_depth' as column_a, 'holiday_flag' as column_b, covar_samp(case when promo_depth is not null and holiday_flag is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and holiday_flag is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) as covariance, covar_pop(case when promo_depth is not null and holiday_flag is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and holiday_flag is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end) / sqrt(var_pop(case when promo_depth is not null and holiday_flag is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then promo_depth end) * var_pop(case when promo_depth is not null and holiday_flag is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(holiday_flag::varchar = 'nan', false) then holiday_flag end)) as r from media_panel
  union all select 5 as i, 7 as j, 'promo_depth' as column_a, 'tv' as column_b, covar_samp(case when promo_depth is not null and tv is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and tv is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) as covariance, covar_pop(case when promo_depth is not null and tv is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and tv is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) / sqrt(var_pop(case when promo_depth is not null and tv is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then promo_depth end) * var_pop(case when promo_depth is not null and tv is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end)) as r from media_panel
  union all select 5 as i, 8 as j, 'promo_depth' as column_a, 'radio' as column_b, covar_samp(case when promo_depth is not null and radio is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and radio is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) as covariance, covar_pop(case when promo_depth is not null and radio is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and radio is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) / sqrt(var_pop(case when promo_depth is not null and radio is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then promo_depth end) * var_pop(case when promo_depth is not null and radio is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end)) as r from media_panel
  union all select 5 as i, 9 as j, 'promo_depth' as column_a, 'social' as column_b, covar_samp(case when promo_depth is not null and social is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and social is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when promo_depth is not null and social is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and social is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when promo_depth is not null and social is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then promo_depth end) * var_pop(case when promo_depth is not null and social is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 5 as i, 10 as j, 'promo_depth' as column_a, 'display' as column_b, covar_samp(case when promo_depth is not null and display is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and display is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when promo_depth is not null and display is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and display is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when promo_depth is not null and display is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then promo_depth end) * var_pop(case when promo_depth is not null and display is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 5 as i, 11 as j, 'promo_depth' as column_a, 'search' as column_b, covar_samp(case when promo_depth is not null and search is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and search is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when promo_depth is not null and search is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then promo_depth end, case when promo_depth is not null and search is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when promo_depth is not null and search is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then promo_depth end) * var_pop(case when promo_depth is not null and search is not null and not coalesce(promo_depth::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 6 as i, 7 as j, 'holiday_flag' as column_a, 'tv' as column_b, covar_samp(case when holiday_flag is not null and tv is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and tv is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) as covariance, covar_pop(case when holiday_flag is not null and tv is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and tv is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end) / sqrt(var_pop(case when holiday_flag is not null and tv is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then holiday_flag end) * var_pop(case when holiday_flag is not null and tv is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(tv::varchar = 'nan', false) then tv end)) as r from media_panel
  union all select 6 as i, 8 as j, 'holiday_flag' as column_a, 'radio' as column_b, covar_samp(case when holiday_flag is not null and radio is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and radio is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) as covariance, covar_pop(case when holiday_flag is not null and radio is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and radio is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) / sqrt(var_pop(case when holiday_flag is not null and radio is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then holiday_flag end) * var_pop(case when holiday_flag is not null and radio is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end)) as r from media_panel
  union all select 6 as i, 9 as j, 'holiday_flag' as column_a, 'social' as column_b, covar_samp(case when holiday_flag is not null and social is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and social is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when holiday_flag is not null and social is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and social is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when holiday_flag is not null and social is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then holiday_flag end) * var_pop(case when holiday_flag is not null and social is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 6 as i, 10 as j, 'holiday_flag' as column_a, 'display' as column_b, covar_samp(case when holiday_flag is not null and display is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and display is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when holiday_flag is not null and display is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and display is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when holiday_flag is not null and display is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then holiday_flag end) * var_pop(case when holiday_flag is not null and display is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 6 as i, 11 as j, 'holiday_flag' as column_a, 'search' as column_b, covar_samp(case when holiday_flag is not null and search is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and search is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when holiday_flag is not null and search is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then holiday_flag end, case when holiday_flag is not null and search is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when holiday_flag is not null and search is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then holiday_flag end) * var_pop(case when holiday_flag is not null and search is not null and not coalesce(holiday_flag::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 7 as i, 8 as j, 'tv' as column_a, 'radio' as column_b, covar_samp(case when tv is not null and radio is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then tv end, case when tv is not null and radio is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) as covariance, covar_pop(case when tv is not null and radio is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then tv end, case when tv is not null and radio is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end) / sqrt(var_pop(case when tv is not null and radio is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then tv end) * var_pop(case when tv is not null and radio is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(radio::varchar = 'nan', false) then radio end)) as r from media_panel
  union all select 7 as i, 9 as j, 'tv' as column_a, 'social' as column_b, covar_samp(case when tv is not null and social is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then tv end, case when tv is not null and social is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when tv is not null and social is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then tv end, case when tv is not null and social is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when tv is not null and social is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then tv end) * var_pop(case when tv is not null and social is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 7 as i, 10 as j, 'tv' as column_a, 'display' as column_b, covar_samp(case when tv is not null and display is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then tv end, case when tv is not null and display is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when tv is not null and display is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then tv end, case when tv is not null and display is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when tv is not null and display is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then tv end) * var_pop(case when tv is not null and display is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 7 as i, 11 as j, 'tv' as column_a, 'search' as column_b, covar_samp(case when tv is not null and search is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then tv end, case when tv is not null and search is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when tv is not null and search is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then tv end, case when tv is not null and search is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when tv is not null and search is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then tv end) * var_pop(case when tv is not null and search is not null and not coalesce(tv::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 8 as i, 9 as j, 'radio' as column_a, 'social' as column_b, covar_samp(case when radio is not null and social is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then radio end, case when radio is not null and social is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) as covariance, covar_pop(case when radio is not null and social is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then radio end, case when radio is not null and social is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end) / sqrt(var_pop(case when radio is not null and social is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then radio end) * var_pop(case when radio is not null and social is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(social::varchar = 'nan', false) then social end)) as r from media_panel
  union all select 8 as i, 10 as j, 'radio' as column_a, 'display' as column_b, covar_samp(case when radio is not null and display is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then radio end, case when radio is not null and display is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when radio is not null and display is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then radio end, case when radio is not null and display is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when radio is not null and display is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then radio end) * var_pop(case when radio is not null and display is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 8 as i, 11 as j, 'radio' as column_a, 'search' as column_b, covar_samp(case when radio is not null and search is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then radio end, case when radio is not null and search is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when radio is not null and search is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then radio end, case when radio is not null and search is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when radio is not null and search is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then radio end) * var_pop(case when radio is not null and search is not null and not coalesce(radio::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 9 as i, 10 as j, 'social' as column_a, 'display' as column_b, covar_samp(case when social is not null and display is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then social end, case when social is not null and display is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) as covariance, covar_pop(case when social is not null and display is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then social end, case when social is not null and display is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end) / sqrt(var_pop(case when social is not null and display is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then social end) * var_pop(case when social is not null and display is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(display::varchar = 'nan', false) then display end)) as r from media_panel
  union all select 9 as i, 11 as j, 'social' as column_a, 'search' as column_b, covar_samp(case when social is not null and search is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then social end, case when social is not null and search is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when social is not null and search is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then social end, case when social is not null and search is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when social is not null and search is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then social end) * var_pop(case when social is not null and search is not null and not coalesce(social::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
  union all select 10 as i, 11 as j, 'display' as column_a, 'search' as column_b, covar_samp(case when display is not null and search is not null and not coalesce(display::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then display end, case when display is not null and search is not null and not coalesce(display::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) as covariance, covar_pop(case when display is not null and search is not null and not coalesce(display::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then display end, case when display is not null and search is not null and not coalesce(display::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end) / sqrt(var_pop(case when display is not null and search is not null and not coalesce(display::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then display end) * var_pop(case when display is not null and search is not null and not coalesce(display::varchar = 'nan', false) and not coalesce(search::varchar = 'nan', false) then search end)) as r from media_panel
),
d as (select i, j, column_a, column_b, covariance, case when isnan(r) or isinf(r) then null else r end as corr from c)
select row_number() over (order by abs(corr) desc nulls last, i, j)::integer as rank, column_a, column_b, covariance, corr
from d qualify rank <= 50
