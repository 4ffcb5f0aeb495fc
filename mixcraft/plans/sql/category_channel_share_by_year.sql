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
x as (select *, b_acv_distribution * coalesce(acv_distribution, 0) as xb_acv_distribution, b_avg_price * coalesce(avg_price, 0) as xb_avg_price, b_promo_depth * coalesce(promo_depth, 0) as xb_promo_depth, b_holiday_flag * coalesce(holiday_flag, 0) as xb_holiday_flag, b_tv * coalesce(tv, 0) as xb_tv, b_radio * coalesce(radio, 0) as xb_radio, b_social * coalesce(social, 0) as xb_social, b_display * coalesce(display, 0) as xb_display, b_search * coalesce(search, 0) as xb_search from eff),
y as (select *, b0 + xb_acv_distribution + xb_avg_price + xb_promo_depth + xb_holiday_flag as bb, xb_tv + xb_radio + xb_social + xb_display + xb_search as mm from x),
z as (select *, exp(bb + mm + u) as Predicted_sales, exp(bb + mm) - exp(bb + mm - xb_tv) as raw_tv, exp(bb + mm) - exp(bb + mm - xb_radio) as raw_radio, exp(bb + mm) - exp(bb + mm - xb_social) as raw_social, exp(bb + mm) - exp(bb + mm - xb_display) as raw_display, exp(bb + mm) - exp(bb + mm - xb_search) as raw_search from y),
zz as (select *, Predicted_sales - exp(bb) - (raw_tv + raw_radio + raw_social + raw_display + raw_search) as gap,
  abs(raw_tv) + abs(raw_radio) + abs(raw_social) + abs(raw_display) + abs(raw_search) as sabs from z),
w as (
  select ppg_item, week_start, category, units_sold, sales_dollars, avg_price, exp(b0) as intercept,
    exp(b0 + xb_acv_distribution) - exp(b0) as acv_distribution_contribution_base, exp(b0 + xb_acv_distribution + xb_avg_price) - exp(b0 + xb_acv_distribution) as avg_price_contribution_base, exp(b0 + xb_acv_distribution + xb_avg_price + xb_promo_depth) - exp(b0 + xb_acv_distribution + xb_avg_price) as promo_depth_contribution_base, exp(b0 + xb_acv_distribution + xb_avg_price + xb_promo_depth + xb_holiday_flag) - exp(b0 + xb_acv_distribution + xb_avg_price + xb_promo_depth) as holiday_flag_contribution_base,
    case when sabs > 0 then raw_tv + gap * abs(raw_tv) / sabs else raw_tv end as tv_contribution_impact, case when sabs > 0 then raw_radio + gap * abs(raw_radio) / sabs else raw_radio end as radio_contribution_impact, case when sabs > 0 then raw_social + gap * abs(raw_social) / sabs else raw_social end as social_contribution_impact, case when sabs > 0 then raw_display + gap * abs(raw_display) / sabs else raw_display end as display_contribution_impact, case when sabs > 0 then raw_search + gap * abs(raw_search) / sabs else raw_search end as search_contribution_impact,
    Predicted_sales
  from zz
),
agg as (
  select category, year(week_start)::integer as year,
    sum(tv_contribution_impact) as tv, sum(radio_contribution_impact) as radio, sum(social_contribution_impact) as social, sum(display_contribution_impact) as display, sum(search_contribution_impact) as search, sum(Predicted_sales) as predicted
  from w group by 1, 2
)
select category, year, channel, contribution, predicted,
  case when predicted = 0 then null else contribution / predicted end as share
from (unpivot agg on tv, radio, social, display, search into name channel value contribution)
