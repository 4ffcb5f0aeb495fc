with r as (
  select feature, value, y from (select median_house_value as y, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income from housing_tracts)
    unpivot include nulls (value for feature in (longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income))
  where value is not null and y is not null
),
e as (
  select feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) as qf,
    list_sort(list_distinct(quantile_cont(y, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) as qt,
    covar_pop(value, y) / sqrt(var_pop(value) * var_pop(y)) as r
  from r group by feature
),
b as (
  select r.feature, greatest(1, len(list_filter(qf[1:len(qf) - 1], lambda x: x < value))) as bf,
    greatest(1, len(list_filter(qt[1:len(qt) - 1], lambda x: x < y))) as bt
  from r join e using (feature)
),
j as (select feature, bf, bt, count(*) as n from b group by all),
m as (
  select feature, n, sum(n) over (partition by feature) as tot, sum(n) over (partition by feature, bf) as na,
    sum(n) over (partition by feature, bt) as nb
  from j
),
mi as (select feature, sum((n / tot) * ln((n / tot) / ((na / tot) * (nb / tot)))) as mutual_info from m group by feature)
select e.feature, case when isnan(e.r) or isinf(e.r) then null else e.r end as corr, mi.mutual_info
from e left join mi using (feature)
