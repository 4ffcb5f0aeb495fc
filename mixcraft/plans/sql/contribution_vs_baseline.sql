with panel as (
  select ppg_item, week_start, max(region) as region, max(category) as category, max(units_sold) as units_sold, max(sales_dollars) as sales_dollars, max(avg_price) as avg_price, max(competitor_price) as competitor_price, max(acv_distribution) as acv_distribution, max(promo_depth) as promo_depth, max(holiday_flag) as holiday_flag, max(tv) as tv, max(radio) as radio, max(social) as social, max(display) as display, max(search) as search
  from media_panel group by ppg_item, week_start
),
coef as (select term, ppg_item, max(beta) as beta from mix_coefficients group by term, ppg_item),
fixed as (select term, beta from coef where ppg_item is null),
eff as (
  select p.*, coalesce((select beta from fixed where term = 'global_intercept'), 0) as b0,
    coalesce(gi.beta, 0) as u,
    coalesce(f_units_sold.beta + coalesce(g_units_sold.beta, 0), 0) as b_units_sold, coalesce(f_sales_dollars.beta + coalesce(g_sales_dollars.beta, 0), 0) as b_sales_dollars, coalesce(f_avg_price.beta + coalesce(g_avg_price.beta, 0), 0) as b_avg_price, coalesce(f_competitor_price.beta + coalesce(g_competitor_price.beta, 0), 0) as b_competitor_price, coalesce(f_acv_distribution.beta + coalesce(g_acv_distribution.beta, 0), 0) as b_acv_distribution, coalesce(f_promo_depth.beta + coalesce(g_promo_depth.beta, 0), 0) as b_promo_depth, coalesce(f_holiday_flag.beta + coalesce(g_holiday_flag.beta, 0), 0) as b_holiday_flag, coalesce(f_tv.beta + coalesce(g_tv.beta, 0), 0) as b_tv, coalesce(f_radio.beta + coalesce(g_radio.beta, 0), 0) as b_radio, coalesce(f_social.beta + coalesce(g_social.beta, 0), 0) as b_social, coalesce(f_display.beta + coalesce(g_display.beta, 0), 0) as b_display, coalesce(f_search.beta + coalesce(g_search.beta, 0), 0) as b_search
  from panel p
  left join coef gi on gi.term = 'group_intercept' and gi.ppg_item = p.ppg_item
  left join fixed f_units_sold on f_units_sold.term = 'units_sold'
  left join coef g_units_sold on g_units_sold.term = 'units_sold' and g_units_sold.ppg_item = p.ppg_item
  left join fixed f_sales_dollars on f_sales_dollars.term = 'sales_dollars'
  left join coef g_sales_dollars on g_sales_dollars.term = 'sales_dollars' and g_sales_dollars.ppg_item = p.ppg_item
  left join fixed f_avg_price on f_avg_price.term = 'avg_price'
  left join coef g_avg_price on g_avg_price.term = 'avg_price' and g_avg_price.ppg_item = p.ppg_item
  left join fixed f_competitor_price on f_competitor_price.term = 'competitor_price'
  left join coef g_competitor_price on g_competitor_price.term = 'competitor_price' and g_competitor_price.ppg_item = p.ppg_item
  left join fixed f_acv_distribution on f_acv_distribution.term = 'acv_distribution'
  left join coef g_acv_distribution on g_acv_distribution.term = 'acv_distribution' and g_acv_distribution.ppg_item = p.ppg_item
  left join fixed f_promo_depth on f_promo_depth.term = 'promo_depth'
  left join coef g_promo_depth on g_promo_depth.term = 'promo_depth' and g_promo_depth.ppg_item = p.ppg_item
  left join fixed f_holiday_flag on f_holiday_flag.term = 'holiday_flag'
  left join coef g_holiday_flag on g_holiday_flag.term = 'holiday_flag' and g_holiday_flag.ppg_item = p.ppg_item
  left join fixed f_tv on f_tv.term = 'tv'
  left join coef g_tv on g_tv.term = 'tv' and g_tv.ppg_item = p.ppg_item
  left join fixed f_radio on f_radio.term = 'radio'
  left join coef g_radio on g_radio.term = 'radio' and g_radio.ppg_item = p.ppg_item
  left join fixed f_social on f_social.term = 'social'
  left join coef g_social on g_social.term = 'social' and g_social.ppg_item = p.ppg_item
  left join fixed f_display on f_display.term = 'display'
  left join coef g_display on g_display.term = 'display' and g_display.ppg_item = p.ppg_item
  left join fixed f_search on f_search.term = 'search'
  left join coef g_search on g_search.term = 'search' and g_search.ppg_item = p.ppg_item
),
stats as (select min(tv) as s_tv, 0.0 as s_radio, 0.0 as s_social, quantile_cont(display, 0.5) as s_display, avg(search) as s_search, avg(avg_price) as s_avg_price, (select v from (select promo_depth as v, count(*) as n from panel where promo_depth is not null group by 1) order by n desc, v asc limit 1) as s_promo_depth, max(holiday_flag) as s_holiday_flag from panel),
a as (select eff.*, stats.*, b0 + u + b_units_sold * coalesce(units_sold, 0) + b_sales_dollars * coalesce(sales_dollars, 0) + b_avg_price * coalesce(avg_price, 0) + b_competitor_price * coalesce(competitor_price, 0) + b_acv_distribution * coalesce(acv_distribution, 0) + b_promo_depth * coalesce(promo_depth, 0) + b_holiday_flag * coalesce(holiday_flag, 0) + b_tv * coalesce(tv, 0) + b_radio * coalesce(radio, 0) + b_social * coalesce(social, 0) + b_display * coalesce(display, 0) + b_search * coalesce(search, 0) as eta, b0 + u + b_units_sold * coalesce(units_sold, 0) + b_sales_dollars * coalesce(sales_dollars, 0) + b_avg_price * coalesce(avg_price, 0) + b_competitor_price * coalesce(competitor_price, 0) + b_acv_distribution * coalesce(acv_distribution, 0) + b_promo_depth * coalesce(promo_depth, 0) + b_holiday_flag * coalesce(holiday_flag, 0) + b_tv * coalesce(tv, 0) + b_radio * coalesce(radio, 0) + b_social * coalesce(social, 0) + b_display * coalesce(display, 0) + b_search * coalesce(search, 0) - b_tv * coalesce(tv, 0) + b_tv * coalesce(s_tv, 0) - b_radio * coalesce(radio, 0) + b_radio * coalesce(s_radio, 0) - b_social * coalesce(social, 0) + b_social * coalesce(s_social, 0) - b_display * coalesce(display, 0) + b_display * coalesce(s_display, 0) - b_search * coalesce(search, 0) + b_search * coalesce(s_search, 0) - b_avg_price * coalesce(avg_price, 0) + b_avg_price * coalesce(s_avg_price, 0) - b_acv_distribution * coalesce(acv_distribution, 0) + b_acv_distribution * coalesce(acv_distribution, 0) - b_promo_depth * coalesce(promo_depth, 0) + b_promo_depth * coalesce(s_promo_depth, 0) - b_holiday_flag * coalesce(holiday_flag, 0) + b_holiday_flag * coalesce(s_holiday_flag, 0) as eta0 from eff, stats),
b as (select *, exp(eta) as P, exp(eta0) as P0 from a),
c as (select *, P - exp(eta - b_tv * coalesce(tv, 0) + b_tv * coalesce(s_tv, 0)) as raw_tv, P - exp(eta - b_radio * coalesce(radio, 0) + b_radio * coalesce(s_radio, 0)) as raw_radio, P - exp(eta - b_social * coalesce(social, 0) + b_social * coalesce(s_social, 0)) as raw_social, P - exp(eta - b_display * coalesce(display, 0) + b_display * coalesce(s_display, 0)) as raw_display, P - exp(eta - b_search * coalesce(search, 0) + b_search * coalesce(s_search, 0)) as raw_search, P - exp(eta - b_avg_price * coalesce(avg_price, 0) + b_avg_price * coalesce(s_avg_price, 0)) as raw_avg_price, P - exp(eta - b_promo_depth * coalesce(promo_depth, 0) + b_promo_depth * coalesce(s_promo_depth, 0)) as raw_promo_depth, P - exp(eta - b_holiday_flag * coalesce(holiday_flag, 0) + b_holiday_flag * coalesce(s_holiday_flag, 0)) as raw_holiday_flag from b),
d as (select *, (P - P0) - (raw_tv + raw_radio + raw_social + raw_display + raw_search + raw_avg_price + raw_promo_depth + raw_holiday_flag) as gap, abs(raw_tv) + abs(raw_radio) + abs(raw_social) + abs(raw_display) + abs(raw_search) + abs(raw_avg_price) + abs(raw_promo_depth) + abs(raw_holiday_flag) as sabs from c),
e as (
  select ppg_item, week_start,
    case when sabs > 0 then raw_tv + gap * abs(raw_tv) / sabs else raw_tv end as tv_contribution_inc_base, case when sabs > 0 then raw_radio + gap * abs(raw_radio) / sabs else raw_radio end as radio_contribution_inc_base, case when sabs > 0 then raw_social + gap * abs(raw_social) / sabs else raw_social end as social_contribution_inc_base, case when sabs > 0 then raw_display + gap * abs(raw_display) / sabs else raw_display end as display_contribution_inc_base, case when sabs > 0 then raw_search + gap * abs(raw_search) / sabs else raw_search end as search_contribution_inc_base, case when sabs > 0 then raw_avg_price + gap * abs(raw_avg_price) / sabs else raw_avg_price end as avg_price_contribution_inc_base, case when sabs > 0 then raw_promo_depth + gap * abs(raw_promo_depth) / sabs else raw_promo_depth end as promo_depth_contribution_inc_base, case when sabs > 0 then raw_holiday_flag + gap * abs(raw_holiday_flag) / sabs else raw_holiday_flag end as holiday_flag_contribution_inc_base,
    P0 as baseline_sales, P as Predicted_sales
  from d
)
select ppg_item, week_start, term, value from (
  unpivot e on tv_contribution_inc_base, radio_contribution_inc_base, social_contribution_inc_base, display_contribution_inc_base, search_contribution_inc_base, avg_price_contribution_inc_base, promo_depth_contribution_inc_base, holiday_flag_contribution_inc_base, baseline_sales, Predicted_sales into name term value value
)
