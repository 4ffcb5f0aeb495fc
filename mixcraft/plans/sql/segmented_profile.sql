select ocean_proximity as segment, "column", count(value)::bigint as n,
  count(*) filter (where value is null)::bigint as n_missing, avg(value) as mean, stddev_samp(value) as std,
  min(value) as min, quantile_cont(value, 0.5) as median, max(value) as max
from (select * from (select ocean_proximity, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value from housing_tracts) unpivot include nulls (value for "column" in (longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value))) group by 1, 2
