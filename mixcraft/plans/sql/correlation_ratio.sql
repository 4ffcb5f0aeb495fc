with l as (select ocean_proximity, "column", value from (select * from (select ocean_proximity, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value from housing_tracts) unpivot include nulls (value for "column" in (longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income, median_house_value))) where value is not null),
o as (select "column", avg(value) as mu, var_pop(value) * count(value) as sst from l group by 1),
g as (select "column", ocean_proximity, count(*) as n, avg(value) as m from l group by 1, 2),
b as (select g."column", sum(n * power(m - mu, 2)) as ssb, any_value(sst) as sst from g join o using ("column") group by 1)
select "column", least(case when ssb = 0 then 0.0 else sqrt(ssb / sst) end, 1.0) as eta from b
