with med as (select quantile_cont(longitude, 0.5) as md_longitude, quantile_cont(latitude, 0.5) as md_latitude, quantile_cont(housing_median_age, 0.5) as md_housing_median_age, quantile_cont(total_rooms, 0.5) as md_total_rooms, quantile_cont(total_bedrooms, 0.5) as md_total_bedrooms, quantile_cont(population, 0.5) as md_population, quantile_cont(households, 0.5) as md_households, quantile_cont(median_income, 0.5) as md_median_income from housing_tracts),
f as (select tract_id, ocean_proximity, median_house_value, coalesce(longitude, md_longitude) as longitude, coalesce(latitude, md_latitude) as latitude, coalesce(housing_median_age, md_housing_median_age) as housing_median_age, coalesce(total_rooms, md_total_rooms) as total_rooms, coalesce(total_bedrooms, md_total_bedrooms) as total_bedrooms, coalesce(population, md_population) as population, coalesce(households, md_households) as households, coalesce(median_income, md_median_income) as median_income from housing_tracts, med),
r as (select *, case when households = 0 then null else total_rooms / households end as rooms_per_household, case when households = 0 then null else population / households end as population_per_household, case when total_rooms = 0 then null else total_bedrooms / total_rooms end as bedrooms_per_room from f),
st as (select avg(longitude) as m_longitude, stddev_pop(longitude) as s_longitude, avg(latitude) as m_latitude, stddev_pop(latitude) as s_latitude, avg(housing_median_age) as m_housing_median_age, stddev_pop(housing_median_age) as s_housing_median_age, avg(total_rooms) as m_total_rooms, stddev_pop(total_rooms) as s_total_rooms, avg(total_bedrooms) as m_total_bedrooms, stddev_pop(total_bedrooms) as s_total_bedrooms, avg(population) as m_population, stddev_pop(population) as s_population, avg(households) as m_households, stddev_pop(households) as s_households, avg(median_income) as m_median_income, stddev_pop(median_income) as s_median_income, avg(rooms_per_household) as m_rooms_per_household, stddev_pop(rooms_per_household) as s_rooms_per_household, avg(population_per_household) as m_population_per_household, stddev_pop(population_per_household) as s_population_per_household, avg(bedrooms_per_room) as m_bedrooms_per_room, stddev_pop(bedrooms_per_room) as s_bedrooms_per_room from r)
select tract_id, case when longitude is null then null when s_longitude = 0 then 0.0 else (longitude - m_longitude) / s_longitude end as longitude, case when latitude is null then null when s_latitude = 0 then 0.0 else (latitude - m_latitude) / s_latitude end as latitude, case when housing_median_age is null then null when s_housing_median_age = 0 then 0.0 else (housing_median_age - m_housing_median_age) / s_housing_median_age end as housing_median_age, case when total_rooms is null then null when s_total_rooms = 0 then 0.0 else (total_rooms - m_total_rooms) / s_total_rooms end as total_rooms, case when total_bedrooms is null then null when s_total_bedrooms = 0 then 0.0 else (total_bedrooms - m_total_bedrooms) / s_total_bedrooms end as total_bedrooms, case when population is null then null when s_population = 0 then 0.0 else (population - m_population) / s_population end as population, case when households is null then null when s_households = 0 then 0.0 else (households - m_households) / s_households end as households, case when median_income is null then null when s_median_income = 0 then 0.0 else (median_income - m_median_income) / s_median_income end as median_income, case when rooms_per_household is null then null when s_rooms_per_household = 0 then 0.0 else (rooms_per_household - m_rooms_per_household) / s_rooms_per_household end as rooms_per_household, case when population_per_household is null then null when s_population_per_household = 0 then 0.0 else (population_per_household - m_population_per_household) / s_population_per_household end as population_per_household, case when bedrooms_per_room is null then null when s_bedrooms_per_room = 0 then 0.0 else (bedrooms_per_room - m_bedrooms_per_room) / s_bedrooms_per_room end as bedrooms_per_room,
  coalesce((ocean_proximity = 'INLAND')::integer, 0) as op_inland, coalesce((ocean_proximity = 'NEAR COAST')::integer, 0) as op_near_coast, coalesce((ocean_proximity = 'LAKESIDE')::integer, 0) as op_lakeside, coalesce((ocean_proximity = 'BAYFRONT')::integer, 0) as op_bayfront, coalesce((ocean_proximity = 'ISLAND')::integer, 0) as op_island,
  median_house_value
from r, st
