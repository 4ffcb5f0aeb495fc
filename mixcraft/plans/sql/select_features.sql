with c as (
  select 'longitude' as feature, abs(covar_pop(longitude, median_house_value) / sqrt(var_pop(case when median_house_value is not null then longitude end) * var_pop(case when longitude is not null then median_house_value end))) as r from housing_tracts
  union all select 'latitude' as feature, abs(covar_pop(latitude, median_house_value) / sqrt(var_pop(case when median_house_value is not null then latitude end) * var_pop(case when latitude is not null then median_house_value end))) as r from housing_tracts
  union all select 'housing_median_age' as feature, abs(covar_pop(housing_median_age, median_house_value) / sqrt(var_pop(case when median_house_value is not null then housing_median_age end) * var_pop(case when housing_median_age is not null then median_house_value end))) as r from housing_tracts
  union all select 'total_rooms' as feature, abs(covar_pop(total_rooms, median_house_value) / sqrt(var_pop(case when median_house_value is not null then total_rooms end) * var_pop(case when total_rooms is not null then median_house_value end))) as r from housing_tracts
  union all select 'total_bedrooms' as feature, abs(covar_pop(total_bedrooms, median_house_value) / sqrt(var_pop(case when median_house_value is not null then total_bedrooms end) * var_pop(case when total_bedrooms is not null then median_house_value end))) as r from housing_tracts
  union all select 'population' as feature, abs(covar_pop(population, median_house_value) / sqrt(var_pop(case when median_house_value is not null then population end) * var_pop(case when population is not null then median_house_value end))) as r from housing_tracts
  union all select 'households' as feature, abs(covar_pop(households, median_house_value) / sqrt(var_pop(case when median_house_value is not null then households end) * var_pop(case when households is not null then median_house_value end))) as r from housing_tracts
  union all select 'median_income' as feature, abs(covar_pop(median_income, median_house_value) / sqrt(var_pop(case when median_house_value is not null then median_income end) * var_pop(case when median_income is not null then median_house_value end))) as r from housing_tracts
),
d as (select feature, case when isnan(r) or isinf(r) then null else r end as score from c)
select feature, score, row_number() over (order by score desc nulls last, feature)::integer as rank from d
qualify rank <= 5
