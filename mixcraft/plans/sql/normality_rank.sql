with m as (
  select "column", count(value) as n, avg(value) as mu from (select * from (select ocean_proximity, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value from housing_tracts) unpivot include nulls (value for "column" in (longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value))) group by 1
),
c as (
  select l."column", m.n, avg(power(value - mu, 2)) as m2, avg(power(value - mu, 3)) as m3, avg(power(value - mu, 4)) as m4
  from (select * from (select ocean_proximity, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value from housing_tracts) unpivot include nulls (value for "column" in (longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value))) l join m using ("column") where value is not null group by 1, 2
),
s as (
  select "column", n::bigint as n, case when m2 = 0 then null else m3 / power(m2, 1.5) end as skewness,
    case when m2 = 0 then null else m4 / power(m2, 2) end as kurtosis from c
)
select *, n / 6.0 * (power(skewness, 2) + power(kurtosis - 3, 2) / 4) as jb,
  row_number() over (order by n / 6.0 * (power(skewness, 2) + power(kurtosis - 3, 2) / 4) asc nulls last, "column")::integer as rank
from s
