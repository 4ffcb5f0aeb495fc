with l as (select "column", value from (select * from (select ocean_proximity, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value from housing_tracts) unpivot include nulls (value for "column" in (longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value))) where value is not null),
st as (select "column", count(*) as n, stddev_samp(value) as s, min(value) as lo, max(value) as hi from l group by 1),
g as (select "column", i, lo + i * (hi - lo) / 49 as x, n, s * power(n, -0.2) as h from st, range(50) t(i))
select g."column", g.i::integer as grid_index, g.x,
  case when g.h is null or g.h = 0 then null else sum(exp(-0.5 * power((g.x - l.value) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) end as density
from g join l using ("column") group by g."column", g.i, g.x, g.n, g.h
