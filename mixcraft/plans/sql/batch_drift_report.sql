with sides as (select 1 as side, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income from housing_tracts union all select 0, longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income from new_tracts),
a as (select side, unnest(['longitude', 'latitude', 'housing_median_age', 'total_rooms', 'total_bedrooms', 'population', 'households', 'median_income']) as feature, unnest([longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income]) as v from sides),
n as (select feature, count(v) filter (side = 1) as nt, count(v) filter (side = 0) as nb,
        1 - count(v) filter (side = 1) / count(*) filter (side = 1) as mt, 1 - count(v) filter (side = 0) / count(*) filter (side = 0) as mb
      from a group by feature),
c as (select feature, v, sum(sum(side)) over w as ct, sum(sum(1 - side)) over w as cb
      from a where v is not null group by feature, v window w as (partition by feature order by v)),
place as (select ocean_proximity, count(*) filter (side = 1) / (select count(*) from housing_tracts) as pt,
            count(*) filter (side = 0) / (select count(*) from new_tracts) as pb
          from (select 1 as side, ocean_proximity from housing_tracts union all select 0, ocean_proximity from new_tracts) group by 1)
select feature, any_value(mt) as train_missing, any_value(mb) as batch_missing, max(abs(ct / nt - cb / nb)) as distance
from n left join c using (feature) group by feature
union all
select 'ocean_proximity', (select avg((ocean_proximity is null)::int) from housing_tracts),
  (select avg((ocean_proximity is null)::int) from new_tracts), sum(abs(pt - pb)) / 2
from place
