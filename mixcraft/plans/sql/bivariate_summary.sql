select ocean_proximity, count(*)::bigint as n, min(median_house_value) as min,
  quantile_cont(median_house_value, 0.25) as q1, quantile_cont(median_house_value, 0.5) as median,
  quantile_cont(median_house_value, 0.75) as q3, max(median_house_value) as max, avg(median_house_value) as mean
from housing_tracts group by 1
