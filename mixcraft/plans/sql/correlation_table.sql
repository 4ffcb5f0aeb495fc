with c as (
  select 'longitude' as column_a, 'latitude' as column_b, covar_pop(longitude, latitude) / sqrt(var_pop(case when latitude is not null then longitude end) * var_pop(case when longitude is not null then latitude end)) as r from housing_tracts
  union all select 'longitude' as column_a, 'housing_median_age' as column_b, covar_pop(longitude, housing_median_age) / sqrt(var_pop(case when housing_median_age is not null then longitude end) * var_pop(case when longitude is not null then housing_median_age end)) as r from housing_tracts
  union all select 'longitude' as column_a, 'total_rooms' as column_b, covar_pop(longitude, total_rooms) / sqrt(var_pop(case when total_rooms is not null then longitude end) * var_pop(case when longitude is not null then total_rooms end)) as r from housing_tracts
  union all select 'longitude' as column_a, 'total_bedrooms' as column_b, covar_pop(longitude, total_bedrooms) / sqrt(var_pop(case when total_bedrooms is not null then longitude end) * var_pop(case when longitude is not null then total_bedrooms end)) as r from housing_tracts
  union all select 'longitude' as column_a, 'population' as column_b, covar_pop(longitude, population) / sqrt(var_pop(case when population is not null then longitude end) * var_pop(case when longitude is not null then population end)) as r from housing_tracts
  union all select 'longitude' as column_a, 'households' as column_b, covar_pop(longitude, households) / sqrt(var_pop(case when households is not null then longitude end) * var_pop(case when longitude is not null then households end)) as r from housing_tracts
  union all select 'longitude' as column_a, 'median_income' as column_b, covar_pop(longitude, median_income) / sqrt(var_pop(case when median_income is not null then longitude end) * var_pop(case when longitude is not null then median_income end)) as r from housing_tracts
  union all select 'longitude' as column_a, 'median_house_value' as column_b, covar_pop(longitude, median_house_value) / sqrt(var_pop(case when median_house_value is not null then longitude end) * var_pop(case when longitude is not null then median_house_value end)) as r from housing_tracts
  union all select 'latitude' as column_a, 'housing_median_age' as column_b, covar_pop(latitude, housing_median_age) / sqrt(var_pop(case when housing_median_age is not null then latitude end) * var_pop(case when latitude is not null then housing_median_age end)) as r from housing_tracts
  union all select 'latitude' as column_a, 'total_rooms' as column_b, covar_pop(latitude, total_rooms) / sqrt(var_pop(case when total_rooms is not null then latitude end) * var_pop(case when latitude is not null then total_rooms end)) as r from housing_tracts
  union all select 'latitude' as column_a, 'total_bedrooms' as column_b, covar_pop(latitude, total_bedrooms) / sqrt(var_pop(case when total_bedrooms is not null then latitude end) * var_pop(case when latitude is not null then total_bedrooms end)) as r from housing_tracts
  union all select 'latitude' as column_a, 'population' as column_b, covar_pop(latitude, population) / sqrt(var_pop(case when population is not null then latitude end) * var_pop(case when latitude is not null then population end)) as r from housing_tracts
  union all select 'latitude' as column_a, 'households' as column_b, covar_pop(latitude, households) / sqrt(var_pop(case when households is not null then latitude end) * var_pop(case when latitude is not null then households end)) as r from housing_tracts
  union all select 'latitude' as column_a, 'median_income' as column_b, covar_pop(latitude, median_income) / sqrt(var_pop(case when median_income is not null then latitude end) * var_pop(case when latitude is not null then median_income end)) as r from housing_tracts
  union all select 'latitude' as column_a, 'median_house_value' as column_b, covar_pop(latitude, median_house_value) / sqrt(var_pop(case when median_house_value is not null then latitude end) * var_pop(case when latitude is not null then median_house_value end)) as r from housing_tracts
  union all select 'housing_median_age' as column_a, 'total_rooms' as column_b, covar_pop(housing_median_age, total_rooms) / sqrt(var_pop(case when total_rooms is not null then housing_median_age end) * var_pop(case when housing_median_age is not null then total_rooms end)) as r from housing_tracts
  union all select 'housing_median_age' as column_a, 'total_bedrooms' as column_b, covar_pop(housing_median_age, total_bedrooms) / sqrt(var_pop(case when total_bedrooms is not null then housing_median_age end) * var_pop(case when housing_median_age is not null then total_bedrooms end)) as r from housing_tracts
  union all select 'housing_median_age' as column_a, 'population' as column_b, covar_pop(housing_median_age, population) / sqrt(var_pop(case when population is not null then housing_median_age end) * var_pop(case when housing_median_age is not null then population end)) as r from housing_tracts
  union all select 'housing_median_age' as column_a, 'households' as column_b, covar_pop(housing_median_age, households) / sqrt(var_pop(case when households is not null then housing_median_age end) * var_pop(case when housing_median_age is not null then households end)) as r from housing_tracts
  union all select 'housing_median_age' as column_a, 'median_income' as column_b, covar_pop(housing_median_age, median_income) / sqrt(var_pop(case when median_income is not null then housing_median_age end) * var_pop(case when housing_median_age is not null then median_income end)) as r from housing_tracts
  union all select 'housing_median_age' as column_a, 'median_house_value' as column_b, covar_pop(housing_median_age, median_house_value) / sqrt(var_pop(case when median_house_value is not null then housing_median_age end) * var_pop(case when housing_median_age is not null then median_house_value end)) as r from housing_tracts
  union all select 'total_rooms' as column_a, 'total_bedrooms' as column_b, covar_pop(total_rooms, total_bedrooms) / sqrt(var_pop(case when total_bedrooms is not null then total_rooms end) * var_pop(case when total_rooms is not null then total_bedrooms end)) as r from housing_tracts
  union all select 'total_rooms' as column_a, 'population' as column_b, covar_pop(total_rooms, population) / sqrt(var_pop(case when population is not null then total_rooms end) * var_pop(case when total_rooms is not null then population end)) as r from housing_tracts
  union all select 'total_rooms' as column_a, 'households' as column_b, covar_pop(total_rooms, households) / sqrt(var_pop(case when households is not null then total_rooms end) * var_pop(case when total_rooms is not null then households end)) as r from housing_tracts
  union all select 'total_rooms' as column_a, 'median_income' as column_b, covar_pop(total_rooms, median_income) / sqrt(var_pop(case when median_income is not null then total_rooms end) * var_pop(case when total_rooms is not null then median_income end)) as r from housing_tracts
  union all select 'total_rooms' as column_a, 'median_house_value' as column_b, covar_pop(total_rooms, median_house_value) / sqrt(var_pop(case when median_house_value is not null then total_rooms end) * var_pop(case when total_rooms is not null then median_house_value end)) as r from housing_tracts
  union all select 'total_bedrooms' as column_a, 'population' as column_b, covar_pop(total_bedrooms, population) / sqrt(var_pop(case when population is not null then total_bedrooms end) * var_pop(case when total_bedrooms is not null then population end)) as r from housing_tracts
  union all select 'total_bedrooms' as column_a, 'households' as column_b, covar_pop(total_bedrooms, households) / sqrt(var_pop(case when households is not null then total_bedrooms end) * var_pop(case when total_bedrooms is not null then households end)) as r from housing_tracts
  union all select 'total_bedrooms' as column_a, 'median_income' as column_b, covar_pop(total_bedrooms, median_income) / sqrt(var_pop(case when median_income is not null then total_bedrooms end) * var_pop(case when total_bedrooms is not null then median_income end)) as r from housing_tracts
  union all select 'total_bedrooms' as column_a, 'median_house_value' as column_b, covar_pop(total_bedrooms, median_house_value) / sqrt(var_pop(case when median_house_value is not null then total_bedrooms end) * var_pop(case when total_bedrooms is not null then median_house_value end)) as r from housing_tracts
  union all select 'population' as column_a, 'households' as column_b, covar_pop(population, households) / sqrt(var_pop(case when households is not null then population end) * var_pop(case when population is not null then households end)) as r from housing_tracts
  union all select 'population' as column_a, 'median_income' as column_b, covar_pop(population, median_income) / sqrt(var_pop(case when median_income is not null then population end) * var_pop(case when population is not null then median_income end)) as r from housing_tracts
  union all select 'population' as column_a, 'median_house_value' as column_b, covar_pop(population, median_house_value) / sqrt(var_pop(case when median_house_value is not null then population end) * var_pop(case when population is not null then median_house_value end)) as r from housing_tracts
  union all select 'households' as column_a, 'median_income' as column_b, covar_pop(households, median_income) / sqrt(var_pop(case when median_income is not null then households end) * var_pop(case when households is not null then median_income end)) as r from housing_tracts
  union all select 'households' as column_a, 'median_house_value' as column_b, covar_pop(households, median_house_value) / sqrt(var_pop(case when median_house_value is not null then households end) * var_pop(case when households is not null then median_house_value end)) as r from housing_tracts
  union all select 'median_income' as column_a, 'median_house_value' as column_b, covar_pop(median_income, median_house_value) / sqrt(var_pop(case when median_house_value is not null then median_income end) * var_pop(case when median_income is not null then median_house_value end)) as r from housing_tracts
),
d as (select column_a, column_b, case when isnan(r) or isinf(r) then null else r end as corr from c)
select column_a, column_b, corr, abs(corr) as abs_corr, abs(corr) > 0.6 as high from d
