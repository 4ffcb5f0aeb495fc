with q as (
  select quantile_cont(longitude, 0.01) as lo_longitude, quantile_cont(longitude, 0.99) as hi_longitude, quantile_cont(latitude, 0.01) as lo_latitude, quantile_cont(latitude, 0.99) as hi_latitude, quantile_cont(housing_median_age, 0.01) as lo_housing_median_age, quantile_cont(housing_median_age, 0.99) as hi_housing_median_age, quantile_cont(total_rooms, 0.01) as lo_total_rooms, quantile_cont(total_rooms, 0.99) as hi_total_rooms, quantile_cont(total_bedrooms, 0.01) as lo_total_bedrooms, quantile_cont(total_bedrooms, 0.99) as hi_total_bedrooms, quantile_cont(population, 0.01) as lo_population, quantile_cont(population, 0.99) as hi_population, quantile_cont(households, 0.01) as lo_households, quantile_cont(households, 0.99) as hi_households, quantile_cont(median_income, 0.01) as lo_median_income, quantile_cont(median_income, 0.99) as hi_median_income from housing_tracts
)
select tract_id, case when longitude < lo_longitude then lo_longitude when longitude > hi_longitude then hi_longitude else longitude end as longitude, case when latitude < lo_latitude then lo_latitude when latitude > hi_latitude then hi_latitude else latitude end as latitude, case when housing_median_age < lo_housing_median_age then lo_housing_median_age when housing_median_age > hi_housing_median_age then hi_housing_median_age else housing_median_age end as housing_median_age, case when total_rooms < lo_total_rooms then lo_total_rooms when total_rooms > hi_total_rooms then hi_total_rooms else total_rooms end as total_rooms, case when total_bedrooms < lo_total_bedrooms then lo_total_bedrooms when total_bedrooms > hi_total_bedrooms then hi_total_bedrooms else total_bedrooms end as total_bedrooms, case when population < lo_population then lo_population when population > hi_population then hi_population else population end as population, case when households < lo_households then lo_households when households > hi_households then hi_households else households end as households, case when median_income < lo_median_income then lo_median_income when median_income > hi_median_income then hi_median_income else median_income end as median_income,
  median_house_value
from housing_tracts, q
